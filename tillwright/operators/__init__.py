"""DataFrame-to-DataFrame transformations. They are independent of storage paths and publish no output."""
