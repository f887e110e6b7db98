"""Free-text search through an index of letter triples.

The index holds, for each city, every run of three characters of its lower-cased row text.
A search reads only the triples of its own words, which leaves few candidates, and then
looks at these rows themselves. The result is that of a full scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.cities import row_text, search

#: Follows each row text, so that its last characters begin a triple too.
END = "\0\0"


def build_index(cities: DataFrame) -> DataFrame:
    """``gram, id`` for every distinct triple of a city, sorted by triple so that a search
    skips the files and row groups without its own."""
    text = F.concat(row_text(), F.lit(END))
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, 3)))
    return (cities.select("id", F.explode(grams).alias("gram")).where(~F.col("gram").startswith(" "))
            .select("gram", "id").repartitionByRange("gram", "id").sortWithinPartitions("gram", "id"))


def _matches(word: str) -> list[Column]:
    """What a city's triples must satisfy if it has ``word``: each condition by some triple."""
    if len(word) < 3:
        return [F.col("gram").startswith(word)]
    return [F.col("gram") == word[i:i + 3] for i in range(len(word) - 2)]


def search_index(cities: DataFrame, index: DataFrame, text: str) -> DataFrame:
    """Cities with every word of ``text``, as :func:`~sparkloom.operators.cities.search` finds them."""
    wanted = [match for word in sorted({w.lower() for w in text.split()}) for match in _matches(word)]
    if not wanted:
        return cities
    hits = (index.where(reduce(or_, wanted)).groupBy("id")
            .agg(*[F.max(match).alias(f"m{i}") for i, match in enumerate(wanted)])
            .where(reduce(and_, [F.col(f"m{i}") for i in range(len(wanted))])))
    return search(cities.join(hits.select("id"), "id", "left_semi"), text)
