"""Tests that cross-document operators return the same rows when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from tablekit.llm import frames
from tablekit.llm.jaccard_join import similarity_classes
from tablekit.llm.queries import pack_for_training
from tablekit.llm.substring_dedup import remove_repeated_spans
from tests.llm.support import make_corpus, random_words, text
from tests.support import to_multiset


@pytest.mark.parametrize(
    "operator", [similarity_classes, remove_repeated_spans, pack_for_training]
)
def test_python_task_retries_do_not_change_results(
    spark, no_broadcast, monkeypatch, operator
):
    documents_df = make_corpus(
        spark, [text(random_words(n % 3, 90), random_words(n, n)) for n in range(12)]
    )
    expected = to_multiset(operator(documents_df))
    retries = spark.sparkContext.accumulator(0)
    original_typed_batch = frames.typed_batch

    def fail_on_first_attempt(columns, schema):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")
        retries.add(1)
        return original_typed_batch(columns, schema)

    monkeypatch.setattr(frames, "typed_batch", fail_on_first_attempt)
    assert to_multiset(operator(documents_df)) == expected
    assert retries.value > 0
