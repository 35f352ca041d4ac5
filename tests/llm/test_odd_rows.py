"""Every operator on NULLs, empty and very long texts, repeated rows, empty tables and clashing column names."""

import os

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import decontamination, exact_dedup, language_model, line_dedup, near_dedup, packing, sharding, toxicity
from kestrel.llm.html_text import extract_main_text
from kestrel.llm.url_filter import RULES, judge_urls
from tests.llm.rows import ODD, STORY, frame

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)
MODEL = toxicity.fit(pa.array([STORY, "you fool"] * 20), np.array([0, 1] * 20))
ONE_ROW_EACH = {
    "toxicity": lambda docs: toxicity.score_toxicity(docs, MODEL),
    "near": near_dedup.near_duplicates,
    "exact": exact_dedup.exact_groups,
    "shards": lambda docs: sharding.shard_records(docs, 3, f"odd_rows_{docs.count()}"),
    "language_model": lambda docs: language_model.score(docs, language_model.train(docs)),
    "lines": line_dedup.deduplicate_lines,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_each_row_gets_a_row(spark, name):
    rows = ONE_ROW_EACH[name](frame(spark, ODD)).collect()
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(str(doc_id) for doc_id, _ in ODD)
    assert ONE_ROW_EACH[name](frame(spark, [])).count() == 0


def test_stages_keep_all_columns(spark):
    docs, none = frame(spark, ODD), frame(spark, [])
    items = spark.createDataFrame([(1, "full of fish"), (2, None), (None, "")], "item_id long, text string")
    how = near_dedup.Similarity(5, 80)
    stages = (
        exact_dedup.drop_copies,
        lambda d: toxicity.drop_toxic(d, MODEL),
        lambda d: near_dedup.drop_near_copies(d, how),
        lambda d: decontamination.drop_contaminated(d, items),
    )
    for stage in stages:
        assert stage(docs).columns == docs.columns
        assert 0 < stage(docs).count() <= len(ODD)
        assert stage(none).count() == 0
    assert [row["doc_id"] for row in exact_dedup.drop_copies(docs).filter("doc_id < 3 AND doc_id > 0").collect()] == [1]


def test_packing_covers_odd_rows(spark):
    rows = packing.pack(frame(spark, ODD), VOCABULARY).toPandas()
    assert set(rows["doc_id"].dropna()) == {doc_id for doc_id, _ in ODD if doc_id is not None}
    assert (rows["length"] > 0).all() and rows.groupby("sequence_id")["length"].sum().max() <= 2048
    assert rows[rows["doc_id"] == 4][["start", "length", "doc_tokens"]].values.tolist() == [[0, 1, 1]]
    assert packing.pack(frame(spark, []), VOCABULARY).count() == 0


def test_pages_with_odd_rows(spark):
    pages = [(1, None, None), (None, "http://A.net", "<p>x"), (2, "http://a.net/q?x#y", "<" * 5000), (2, "no scheme", "<!-- open"), (3, "://", "</p></div>&amp;")]
    schema = "page_id long, url string, html string"
    for rows in (pages, []):
        table = spark.createDataFrame(rows, schema).selectExpr("*", "'x' host", "'x' text", "'x' trust")
        assert judge_urls(table, RULES).count() == len(rows)
        assert extract_main_text(table).count() == len(rows)
