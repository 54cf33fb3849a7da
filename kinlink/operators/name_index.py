"""An index of the pieces of names, so that many searches need not read every name.

Each distinct text is listed under every run of one to three of its characters, in lower
case.  A search text must be in a match whole, so it looks only at the texts listed under
the rarest of its own pieces and tests each of them.  Between the wildcards ``%`` and ``_``
every stretch of a search text gives its pieces; one of wildcards alone has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 3


def _runs(text: Column, n: int) -> Column:
    """All runs of ``n`` characters of ``text``."""
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substr(text, i, F.lit(n)))


def name_pieces(texts: DataFrame) -> DataFrame:
    """(piece, text) of each distinct ``text``: the index, to be stored if searches come often."""
    low = F.lower("text")
    pieces = F.array_distinct(F.concat(*[_runs(low, n) for n in range(1, LONGEST + 1)]))
    return texts.filter("text is not null").select("text").distinct().select(F.explode(pieces).alias("piece"), "text")


def search_pieces(queries: DataFrame) -> DataFrame:
    """(q, piece) of each distinct search text: its longest pieces, null if it has only wildcards."""
    stretches = F.split(F.lower("q"), "[%_]")
    size = F.least(F.array_max(F.transform(stretches, F.length)), F.lit(LONGEST))
    found = F.array_distinct(F.flatten(F.transform(stretches, lambda s: F.when(size == 3, _runs(s, 3)).when(size == 2, _runs(s, 2)).otherwise(_runs(s, 1)))))
    return queries.filter("q is not null").select("q").distinct().select("q", F.explode_outer(found).alias("piece"))


def matching_texts(index: DataFrame, texts: DataFrame, queries: DataFrame) -> DataFrame:
    """(q, text): the distinct texts that contain each search text, ignoring case."""
    pattern = F.concat(F.lit("%"), F.regexp_replace("q", r"\\", r"\\\\"), F.lit("%"))
    wanted = search_pieces(queries).withColumn("pattern", pattern)
    used = wanted.select("piece").distinct()
    listed = index.join(used, "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    # a piece that no text has comes first and rightly finds nothing
    rarest = (wanted.filter("piece is not null").join(listed, "piece", "left").groupBy("q", "pattern")
              .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("n"), "piece"))["piece"].alias("piece")))
    found = index.join(rarest, "piece").filter(F.expr("text ILIKE pattern")).select("q", "text")
    # wildcards alone match nearly every text, so there is nothing to look up
    open_ended = wanted.filter("piece is null").select("q", "pattern")
    return found.union(texts.filter("text is not null").select("text").distinct().join(open_ended, F.expr("text ILIKE pattern")).select("q", "text"))
