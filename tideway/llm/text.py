"""Text expressions shared by the corpus operators, all built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SPAN = "array<struct<start:int,end:int,hit:string>>"
_BLOCK = 64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table of a corpus folder, whole."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often (or in whatever lambda) the body reads it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order, parted by ASCII white space; none for NULL."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(body == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(body, SPACE + "+", -1))


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def prefixes(values: Column, zero: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What an associative `join` makes of all values before each one, `zero` before the first.

    An aggregate copies the list it builds at every step, so lists are built
    for short blocks, and the blocks are then joined: the time grows with the
    number of values, not with its square.
    """

    def walk(items: Column, total: Callable[[Column], Column]) -> Column:
        start = F.struct(zero.alias("now"), F.slice(F.array(zero), 1, 0).alias("before"))
        return F.aggregate(items, start, lambda seen, item: F.struct(
            join(seen["now"], total(item)).alias("now"), F.concat(seen["before"], F.array(seen["now"])).alias("before")
        ))

    def joined(blocks: Column) -> Column:
        starts = walk(blocks, lambda block: block["now"])["before"]
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.transform(block["before"], lambda x: join(start, x))))

    def in_blocks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
        return let(F.transform(firsts, lambda i: walk(F.slice(values, i, F.lit(_BLOCK)), lambda v: v)), joined)

    return let(values, in_blocks)


def spans(text: Column, pattern: Column | str, measure: Callable[[Column], Column] = F.length, context: int = 0) -> Column:
    """Where `pattern` matches, leftmost and non-overlapping: (start, end, hit), in code points, end exclusive.

    Another `measure` of a piece of text gives positions in other units. With
    `context`, `before` holds so many characters before the match. The pieces
    between matches give the positions, as Spark has no function that returns
    those of all matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    none = F.expr(f"cast(array() as {SPAN if not context else SPAN.replace('hit:string', 'hit:string,before:string')})")

    def located(hits: Column) -> Column:
        def place(between: Column) -> Column:
            def before(i: Column) -> Column:
                near = F.transform(F.sequence(F.greatest(i - context, F.lit(0)), i), lambda j: F.concat(F.when(j > 0, hits[j - 1]).otherwise(""), between[j]))
                return F.right(F.when(F.length(between[i]) >= context, between[i]).otherwise(F.array_join(near, "")), F.lit(context))

            def found(since: Column, i: Column) -> Column:
                start = since + measure(between[i])
                ends = [start.alias("start"), (start + measure(hits[i])).alias("end"), hits[i].alias("hit")]
                return F.struct(*ends, *([before(i).alias("before")] if context else []))

            lengths = F.transform(hits, lambda hit, i: measure(between[i]) + measure(hit))
            return F.transform(prefixes(lengths, F.lit(0), lambda a, b: a + b), found)

        return F.when(F.size(hits) == 0, none).otherwise(let(F.split(text, pattern, -1), place))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), located)
