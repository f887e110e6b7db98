"""Marks of the shingles that several documents have."""

import numpy as np

from sparkloom.llm import wordblocks as wb
from sparkloom.llm.repeated_shingles import repeated_shingles


def shingles_of(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return wb.shingles(wb.words(data, np.array([0, len(data)])), 5)[0]


def test_shared_shingles_are_marked(spark):
    shared = "one two three four five six seven"
    texts = [f"{shared} alpha beta gamma", f"delta epsilon {shared}", "again and again and again and again and again", None, ""]
    marks = repeated_shingles(spark.createDataFrame([(t,) for t in texts], "text string"), 5, 20).value
    assert marks.of(shingles_of(shared)).all()
    assert not marks.of(shingles_of(texts[2])).any()
    assert marks.of(shingles_of(texts[0])).sum() == 3


def test_no_documents_give_no_marks(spark):
    marks = repeated_shingles(spark.createDataFrame([], "text string"), 5, 0).value
    assert not marks.flags.any()
