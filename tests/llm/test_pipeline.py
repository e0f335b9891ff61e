"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_near_dedup import brute_force_near_duplicates
from tests.support import collect_sorted
from tillwright.llm.queries import read_documents
from tillwright.llm.tables import store


def test_each_stage_produces_expected_output(spark, given_dir, whole_text_encoder):
    stage_dfs = [read_documents(spark, given_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], given_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs[:-1]
    )
    assert set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(
        mixed
    ) and len(filtered) > 0.8 * len(raw)
    assert len({text for _, text in exact_deduped}) == len(exact_deduped)
    assert [doc_id for doc_id, _ in near_deduped] == [
        row[0] for row in brute_force_near_duplicates(exact_deduped) if row[3]
    ]
    assert set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(split_words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    packed = collect_sorted(stage_dfs[-1], "doc_id", "token_ids")
    encoded = [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in packed]
    assert encoded == [
        (doc_id, whole_text_encoder.encode_ordinary(text)) for doc_id, text in mixed
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs_df.selectExpr(
        "doc_id", "nullif(1, doc_id) AS quality", "int(null) AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    digests = {
        row.decoded_sha256
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert bool(digests) == bool(rows) and digests <= {
        sha256(row[1].encode()).hexdigest() for row in rows if row[1]
    }
