"""Jobs over a folder of text tables. The texts are made up for the tests."""

from __future__ import annotations

from pointscope.llm.jobs import document_packing
from pointscope.llm.near_duplicates import fingerprint


def test_near_copies_never_share_a_sequence(spark, scratch):
    text = " ".join(f"word{i}" for i in range(400))
    near = [t for k in range(999) if 0 < (fingerprint(t := f"{text} more{k}") ^ fingerprint(text)).bit_count() <= 3][:3]
    rows = [(i, t, f"s{i}") for i, t in enumerate([text, *near])] + [(None, text, "s8"), (9, None, "s9")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = document_packing(spark, scratch).where("n_words > 0").collect()
    assert len(got) == len({r.bin_id for r in got}) == 5
