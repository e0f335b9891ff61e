"""Jobs that read from and publish to storage. Each can be interrupted at any point and safely rerun."""
