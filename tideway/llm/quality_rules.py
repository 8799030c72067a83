"""Quality rules: reject documents whose statistics lie far from their own language and source.

Two hard rules come first (too few words, too many repeated five-word
windows). The rest is judged by robust multivariate outlier detection: each
document becomes a vector of transformed statistics, a minimum covariance
determinant (MCD) estimate of centre and scatter is fitted for every language
and source, and a document whose Mahalanobis distance exceeds `max_distance`
goes.

The MCD fit starts from medians and absolute deviations and then concentrates:
the `core` share of the rows nearest to the current estimate gives the next
one, until the estimates stop moving (Rousseeuw and Van Driessen, 1999). Each
step is two aggregations over a narrow table, so a source that holds a third
of all rows is combined map-side like any other.

Groups with fewer than `min_group` rows are pooled per language, and pools
that stay small are pooled over all languages. NULL and empty languages or
sources count as the same value. A NULL text has no words and fails the hard
rules. Repeated rows get equal verdicts. An empty table gives an empty one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.text import WORD, let, read_documents, words
from tideway.sources.sinks import stage_table, unstage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

VECTOR = ["word_length", "symbols", "capitals", "repeats"]
#: Least standard deviation of each statistic: below it a difference says nothing about quality.
FLOOR = [0.08, 0.05, 0.04, 0.05]
#: Words that a document's own rates are averaged with, so that short texts do not look extreme by chance.
PRIOR_WORDS = 30
CORE = 0.75
MIN_GROUP = 200
MAX_DISTANCE = 9.0
_GROUP = ["lang_key", "source_key"]


def _repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def twice(order: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(order, i)["h"] == F.get(order, j)["h"], F.lit(False))

            again = F.filter(F.transform(order, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["at"])),
                             lambda x: x.isNotNull())
            start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(
                F.sort_array(again),
                start,
                lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n")),
                lambda s: s["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, twice))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(tokens) < WINDOW, 0).otherwise(let(windows, covered))


def text_statistics(text: Column) -> Column:
    """One struct of counts per text: words, their code points, symbols, capitals, repeated lines and words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    marked = F.regexp_replace(text, r"[^#*$%&|<>\p{Lu}]+", "")

    def counts(tokens: Column, marks: Column) -> Column:
        capitals = F.length(F.translate(marks, "#*$%&|<>", ""))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            (F.length(marks) - capitals).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            capitals.cast("long").alias("n_capitals"),
        )

    return let(words(text), lambda tokens: let(marked, lambda marks: counts(tokens, marks)))


def _vector() -> dict[str, Column]:
    """Square roots steady the spread of rates; the prior words carry a typical prose rate."""
    n = F.col("n_words") + PRIOR_WORDS
    return {
        "word_length": F.log((F.col("word_chars") + 5.5 * PRIOR_WORDS) / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "capitals": F.sqrt((F.col("n_capitals") + 0.12 * PRIOR_WORDS) / (F.col("word_chars") + 5.5 * PRIOR_WORDS)),
        "repeats": F.sqrt(F.col("n_repeat_words") / n),
    }


def measure(docs: DataFrame, text_col: str, lang_col: str, source_col: str, *carry: Column) -> DataFrame:
    """`carry` with each row's statistics, vector, hard verdict and (lang_key, source_key)."""
    counted = docs.select(
        *carry,
        F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang_key"),
        F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source_key"),
        text_statistics(docs[text_col]).alias("counts"),
    )
    names = [c for c in counted.columns if c != "counts"]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(*names, "counts.*").withColumns(_vector()).withColumn("base_failed", failed)


def _strata(measured: DataFrame, min_group: int) -> DataFrame:
    """(lang_key, source_key) -> stratum: the group itself, its language's pool of small groups, or everyone's."""
    groups = measured.groupBy(*_GROUP).agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = F.when(F.col("n") < min_group, F.col("n")).otherwise(0)
    pool = F.sum(small).over(Window.partitionBy("lang_key"))
    return groups.withColumn("pool", pool).select(
        *_GROUP,
        F.when(F.col("n") >= min_group, F.to_json(F.array(*_GROUP)))
        .when(F.col("pool") >= min_group, F.to_json(F.array("lang_key")))
        .otherwise("[]")
        .alias("stratum"),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance, with `w`, the inverted Cholesky factor of the scatter, and `centre`."""
    d = len(VECTOR)
    parts = []
    for i in range(d):
        row = [F.col("w")[i * d + j] * (F.col(VECTOR[j]) - F.col("centre")[j]) for j in range(i + 1)]
        parts.append(F.pow(reduce(Column.__add__, row), F.lit(2)))
    return reduce(Column.__add__, parts)


def _whiten(moments: DataFrame) -> DataFrame:
    """Means m0.. and scatter entries c00, c10.. of each stratum -> (stratum, centre, w)."""
    d = len(VECTOR)
    out = moments
    for i in range(d):  # Cholesky factor, row by row; the floor keeps every pivot positive
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - reduce(Column.__add__, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
            pivot = F.sqrt(F.greatest(rest, F.lit(1e-9)))
            out = out.withColumn(f"l{i}{j}", pivot if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(d):  # its inverse, column by column
        out = out.withColumn(f"w{j}{j}", 1 / F.col(f"l{j}{j}"))
        for i in range(j + 1, d):
            dot = reduce(Column.__add__, [F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)])
            out = out.withColumn(f"w{i}{j}", -dot / F.col(f"l{i}{i}"))
    w = [F.col(f"w{i}{j}") if j <= i else F.lit(0.0) for i in range(d) for j in range(d)]
    return out.select("stratum", F.array(*[F.col(f"m{i}") for i in range(d)]).alias("centre"), F.array(*w).alias("w"))


def _shrinkage() -> Column:
    """Minus the logarithm of the root of the scatter's determinant."""
    return reduce(Column.__add__, [F.log(F.col("w")[i * len(VECTOR) + i]) for i in range(len(VECTOR))])


def _scatter(rows: DataFrame) -> DataFrame:
    """Mean and covariance of the rows of each stratum, with the floor added to the variances."""
    d = range(len(VECTOR))
    means = [F.avg(VECTOR[i]).alias(f"m{i}") for i in d]
    cov = [F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i in d for j in d if j <= i]
    out = rows.groupBy("stratum").agg(*means, *cov)
    return out.withColumns({f"c{i}{i}": F.col(f"c{i}{i}") + FLOOR[i] ** 2 for i in d})


def _start(rows: DataFrame) -> DataFrame:
    """Medians and median absolute deviations: a start that no third of the rows can move far."""
    d = range(len(VECTOR))
    medians = stage_table(rows.groupBy("stratum").agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(VECTOR)]), "medians")
    spread = rows.join(medians, "stratum").groupBy("stratum").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in d],
        *[F.percentile_approx(F.abs(F.col(VECTOR[i]) - F.col(f"m{i}")), 0.5, 1000).alias(f"s{i}") for i in d],
    )
    c = {f"c{i}{j}": (F.pow(1.4826 * F.col(f"s{i}"), 2) + FLOOR[i] ** 2 if i == j else F.lit(0.0)) for i in d for j in d if j <= i}
    return spread.withColumns(c)


def fit_mcd(measured: DataFrame, core: float = CORE, min_group: int = MIN_GROUP, tolerance: float = 0.01) -> DataFrame:
    """(lang_key, source_key, centre, w, scale) of every group; `measured` should be a staged table.

    `scale` makes the median squared distance of a stratum that of a normal
    cloud, which undoes the narrowing that comes from fitting on the core.
    """
    # what is joined to the rows is staged: its size is then known, a small table is broadcast, and no large stratum meets in one task
    strata = stage_table(_strata(measured, min_group), "strata")
    rows = measured.where(~F.col("base_failed")).join(strata, _GROUP).select("stratum", *VECTOR)

    def concentrate(now: DataFrame) -> DataFrame:
        near = rows.join(now, "stratum").withColumn("d2", _distance())
        reach = stage_table(near.groupBy("stratum").agg(F.percentile_approx("d2", core, 1000).alias("reach")), "reach")
        core_rows = near.join(reach, "stratum").where(F.col("d2") <= F.col("reach"))
        new = stage_table(_whiten(_scatter(core_rows)), "mcd")
        unstage(reach)
        return new

    now = concentrate(stage_table(_whiten(_start(rows)), "mcd"))  # the start is no covariance, so the fit is compared from here on
    moved = 1.0
    while moved > tolerance:
        new = concentrate(now)
        sizes = new.select("stratum", _shrinkage().alias("after")).join(now.select("stratum", _shrinkage().alias("before")), "stratum")
        moved = sizes.agg(F.max(F.col("after") - F.col("before"))).first()[0] or 0.0  # falls: concentrating never widens the scatter
        unstage(now)
        now = new
    d = len(VECTOR)
    normal = d * (1 - 2 / (9 * d)) ** 3  # median of chi-squared with d degrees of freedom
    spread = rows.join(now, "stratum").groupBy("stratum").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("median"))
    scaled = now.join(spread, "stratum").withColumn("scale", normal / F.greatest("median", F.lit(normal)))
    return strata.join(scaled.drop("median"), "stratum").drop("stratum")


def judge(measured: DataFrame, fit: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """`measured` with `distance` (NULL where no group could be fitted) and `kept`."""
    out = measured.join(fit, _GROUP, "left").withColumn("distance", F.sqrt(_distance() * F.col("scale")))
    inside = F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return out.withColumn("kept", ~F.col("base_failed") & inside).drop("centre", "w", "scale")


def keep_regular(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    max_distance: float = MAX_DISTANCE, id_col: str = "doc_id",
) -> DataFrame:
    """The rows of `docs`, all columns unchanged, that pass the hard rules and the outlier test."""
    row = [docs[id_col].alias("row_id"), F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("row_text")]
    measured = stage_table(measure(docs, text_col, lang_col, source_col, *row), "statistics")
    key = ["row_id", "row_text", *_GROUP]
    rejected = judge(measured, fit_mcd(measured), max_distance).where(~F.col("kept")).select(key).distinct()
    bad = stage_table(rejected, "rejected")  # its size is known then, so a small one is broadcast and no text is shuffled
    whole = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *row,
        F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang_key"),
        F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source_key"),
    )
    same = [whole[c].eqNullSafe(bad[c]) for c in key]
    return whole.join(bad, reduce(Column.__and__, same), "left_anti").select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    docs = read_documents(spark, folder)
    measured = stage_table(measure(docs, "text", "lang", "source", docs["doc_id"]), "statistics")
    return judge(measured, fit_mcd(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
