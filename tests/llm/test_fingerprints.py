"""Tests for invertible fingerprints, using paragraph set differences as the reference."""

import random
import re

from pyspark.sql import functions as F

from tablekit.llm.fingerprints import (
    compare_versions,
    decode_sketch,
    paragraph_digests,
    subtract_sketches,
)
from tests.llm.support import empty_corpus, edge_case_corpus, edge_case_rows
from tests.support import to_multiset, make_df, listed, get_physical_plan

VERSION_SCHEMA = "id int, old string, new string"


def versions(doc_id, n_shared, n_removed, n_added):
    lines = [
        f"paragraph {doc_id} {index}" for index in range(n_removed + n_shared + n_added)
    ]
    return (
        doc_id,
        "\n".join(lines[: n_removed + n_shared]),
        "\n\n".join(reversed(lines[n_removed:])),
    )


def test_decoding_recovers_exact_paragraph_diff_at_any_size(spark):
    rng = random.Random(4)
    sizes = [
        (5000, 1, 2),
        (3, 1500, 1500),
        *(rng.sample(range(25), 3) for _ in range(200)),
    ]
    df = make_df(
        spark,
        [versions(doc_id, *size) for doc_id, size in enumerate(sizes)],
        VERSION_SCHEMA,
    )
    compared_df = compare_versions(df.repartition(4), "old", new="new")
    old_col, new_col = (paragraph_digests(F.col(name)) for name in ("old", "new"))
    rows = compared_df.select("id", "new_difference", old_col, new_col).collect()
    for doc_id, difference, old_digests, new_digests in rows:
        assert difference.decoded
        assert difference.removed == sorted(set(old_digests) - set(new_digests))
        assert difference.added == sorted(set(new_digests) - set(old_digests))
        assert difference.likeness == sizes[doc_id][0] / sum(sizes[doc_id])
    cell_counts = {doc_id: difference.n_cells for doc_id, difference, *_ in rows}
    assert cell_counts[0] <= 48 and 3000 < cell_counts[1] <= 4 * 3000
    assert not re.search("Python|Arrow", get_physical_plan(compared_df))


def test_subtracting_stored_fingerprints_decodes_or_reports_failure(spark):
    df = make_df(spark, [versions(0, 97, 1, 2), versions(1, 5, 40, 40)], VERSION_SCHEMA)
    stored_df = compare_versions(df, "old", new="new").select(
        "id", "fingerprint", "new_fingerprint"
    )
    stored_df = make_df(spark, listed(stored_df), VERSION_SCHEMA)
    difference = subtract_sketches(
        decode_sketch(F.col("old")), decode_sketch(F.col("new"))
    )
    result_df = stored_df.select("id", difference.decoded, difference.likeness)
    assert sorted(listed(result_df)) == [(0, True, 0.97), (1, False, None)]


def test_equal_paragraph_sets_have_equal_fingerprints_on_edge_cases(spark):
    df = edge_case_corpus(spark).withColumn(
        "doubled", F.concat_ws("\r\n", "text", "text")
    )
    compared_df = compare_versions(df, "text", twice="doubled", other="score")
    result_df = compared_df.selectExpr(
        "doc_id",
        "fingerprint = twice_fingerprint AND fingerprint != other_fingerprint",
        "twice_difference.likeness",
        "other_difference.likeness",
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, True, 1.0, 0.0) for doc_id, _ in edge_case_rows()
    )
    assert listed(compare_versions(empty_corpus(spark), "text")) == []
