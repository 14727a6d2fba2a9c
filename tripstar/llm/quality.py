"""Quality rules: fixed limits on repetition and length, and robust outlier
detection among documents of the same language and source.

Text statistics are computed row by row with built-in functions. Outliers are
found with the minimum covariance determinant: per group, the mean and
covariance are estimated again and again from the share of rows nearest to the
last estimate, so that the odd rows it looks for cannot distort it. This is done
from several starts, and the tightest core, that with the smallest determinant,
counts. A row is rejected when its Mahalanobis distance from it is too large.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Transformed statistics, and for each the smallest spread that counts as one
# standard deviation. Most documents have no symbols or repeats at all; without
# a least spread any trace of them would look infinitely odd.
FEATURES = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.08),
    "capitals": ("sqrt(n_capitals / greatest(word_chars, 1))", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.15),
}


def _shifted(array: str, by: int) -> Column:
    """The array without its first ``by`` elements."""
    return F.slice(array, by + 1, F.size(array))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` and ``n_lines``, ``n_capitals``
    in place of its text. Every column name of the result that ``docs``
    already has is replaced.

    ``n_repeat_words`` counts words inside 8-word windows that occur at least
    twice in the text. Window hashes are built by doubling: hashes of two
    neighbours give pairs, of two pairs fours, and of two fours eights. Each
    array stands in a column of its own because several expressions read it.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("_text", body).withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("_run1", F.transform("_words", lambda word: F.xxhash64(word)))
    for half in (1, 2, 4):
        df = df.withColumn(f"_run{2 * half}", F.zip_with(f"_run{half}", _shifted(f"_run{half}", half), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_windows", F.slice("_run8", 1, F.greatest(F.size("_run8") - (WINDOW - 1), F.lit(0))))

    indexed = F.transform("_windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at")))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(indexed)))
    equal = F.zip_with("_sorted", _shifted("_sorted", 1), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    df = df.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull())))))
    covered = F.zip_with("_starts", _shifted("_starts", 1), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))

    counted = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace("_text", SPACE, "")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")),
    }
    df = df.withColumns({name: column.cast("bigint") for name, column in counted.items()})
    return df.drop(text_col, *[c for c in df.columns if c.startswith("_")])


def _label(keys: list[str], used: int) -> Column:
    """The name of a row's group by the first ``used`` keys."""
    return F.to_json(F.struct(F.lit(used).alias("level"), *[F.col(k) for k in keys[:used]]))


def _groups(stats: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """``stats`` with ``_group``, the group that judges a row: that of all its
    keys, or of fewer of them while there are under ``min_rows`` such rows. The
    last resort is the group of all rows, whatever their number."""
    df = stats.withColumn("_group", F.lit(None).cast("string"))
    for used in range(len(keys), 0, -1):
        counts = df.groupBy(_label(keys, used).alias("_label")).count().where(F.col("count") >= min_rows)
        large = stored(counts.select("_label", F.lit(True).alias("_large")), "groups")
        df = df.withColumn("_label", _label(keys, used)).join(broadcast_if_bounded(large), "_label", "left")
        df = df.withColumn("_group", F.coalesce("_group", F.when(F.col("_large"), F.col("_label")))).drop("_label", "_large")
    return df.withColumn("_group", F.coalesce("_group", _label(keys, 0)))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``_d2``, the squared Mahalanobis distance, by forward
    substitution with the group's Cholesky factor."""
    names = list(FEATURES)
    df = rows.join(broadcast_if_bounded(estimates), "_group")
    for i, name in enumerate(names):
        rest = F.col(f"_x{i}") - F.col(f"_mean{i}")
        for j in range(i):
            rest = rest - F.col(f"_l{i}{j}") * F.col(f"_z{j}")
        df = df.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    return df.withColumn("_d2", sum((F.col(f"_z{i}") ** 2 for i in range(1, len(names))), F.col("_z0") ** 2))


def _estimate(core: DataFrame, of: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of the core rows of each group ``of`` columns."""
    floors = [floor for _, floor in FEATURES.values()]
    size = range(len(floors))
    means = [F.avg(f"_x{i}").alias(f"_mean{i}") for i in size]
    spreads = [F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}{j}") for i in size for j in range(i + 1)]
    df = core.groupBy(of).agg(*means, *spreads)
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"_c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            df = df.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"_l{j}{j}"))
    return df.drop(*[f"_c{i}{j}" for i in size for j in range(i + 1)])


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def _tightest(estimates: DataFrame) -> DataFrame:
    """Of each group's starts the estimate with the smallest determinant."""
    names = [c for c in estimates.columns if c not in ("_group", "_start")]
    determinant = F.lit(1.0)
    for i in range(len(FEATURES)):
        determinant = determinant * F.col(f"_l{i}{i}")
    best = F.min(F.struct(determinant.alias("determinant"), F.col("_start"), *names)).alias("best")
    return estimates.groupBy("_group").agg(best).select("_group", *[F.col(f"best.{name}").alias(name) for name in names])


def outliers(
    stats: DataFrame, keys: list[str], min_rows: int = 200, core: float = 0.75, steps: int = 4, reject_share: float = 1e-9
) -> DataFrame:
    """``stats`` with ``distance``, in robust standard deviations, and
    ``outlier``.

    There are three starts: the group's medians, all its rows, and about one
    row in eight. Each of the ``steps`` that follow takes the ``core`` share
    nearest to the estimate before. Only sums and quantile sketches of a group
    are ever gathered, so a group of any size is spread over all tasks.
    ``reject_share`` is the share of rows that would be rejected if the core's
    normal distribution held for all. Rows of a group with under ``min_rows``
    rows are judged by all rows that share fewer of its keys, in the end by the
    whole table.
    """
    size = range(len(FEATURES))
    rows = _groups(stats, keys, min_rows).withColumns({f"_x{i}": F.expr(sql) for i, (sql, _) in enumerate(FEATURES.values())})
    rows = stored(rows, "statistics")
    judges = stored(rows.select("_group").distinct(), "judges")
    labels = F.array(*[_label(keys, used) for used in range(len(keys) + 1)])
    members = rows.select(F.explode(labels).alias("_group"), *[f"_x{i}" for i in size]).join(broadcast_if_bounded(judges), "_group")
    members = stored(members, "members")

    medians = members.groupBy("_group").agg(*[F.percentile_approx(f"_x{i}", 0.5, F.lit(1000)).alias(f"_mean{i}") for i in size])
    first = medians.withColumns({
        f"_l{i}{j}": F.lit(floor if i == j else 0.0) for i, (_, floor) in enumerate(FEATURES.values()) for j in range(i + 1)
    })
    some = members.where(F.pmod(F.xxhash64(*[f"_x{i}" for i in size]), F.lit(8)) == 0)
    starts = [first, _estimate(members, ["_group"]), _estimate(some, ["_group"])]
    starts = [start.withColumn("_start", F.lit(number)) for number, start in enumerate(starts)]
    estimates = stored(starts[0].unionByName(starts[1]).unionByName(starts[2]), "estimates")
    of = ["_group", "_start"]
    for _ in range(steps):
        near = _distance(members, estimates).select(*members.columns, "_start", "_d2")
        limits = stored(near.groupBy(of).agg(F.percentile_approx("_d2", core, F.lit(1000)).alias("_limit")), "limits")
        estimates = stored(_estimate(near.join(broadcast_if_bounded(limits), of).where("_d2 <= _limit"), of), "estimates")
    estimates = stored(_tightest(estimates), "estimates")
    # The core's spread is smaller than that of all rows: bring its share of rows to where a normal distribution has it.
    near = _distance(members, estimates)
    scale = near.groupBy("_group").agg(F.percentile_approx("_d2", core, F.lit(1000)).alias("_at"))
    scale = scale.select("_group", F.greatest(F.col("_at") / chi_square_quantile(core, len(FEATURES)), F.lit(1.0)).alias("_scale"))
    judged = _distance(rows, stored(estimates.join(scale, "_group"), "estimates"))
    judged = judged.withColumn("distance", F.sqrt(F.col("_d2") / F.col("_scale")))
    limit = chi_square_quantile(1 - reject_share, len(FEATURES)) ** 0.5
    return judged.withColumn("outlier", F.col("distance") > limit).select(*stats.columns, "distance", "outlier")


def judge_quality(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """``id_col``, the text statistics, ``base_failed``, ``distance``,
    ``outlier`` and ``kept`` for every row.

    ``base_failed`` holds for fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of words in repeated windows; such rows take
    no part in the estimates. Null and blank texts have no words and fail.
    Null languages and sources form groups like any other value.
    """
    narrow = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source")
    )
    stats = text_statistics(narrow).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    )
    stats = stored(stats, "counts")
    judged = outliers(stats.where("NOT base_failed"), ["lang", "source"])
    failed = stats.where("base_failed").withColumn("outlier", F.lit(None).cast("boolean"))
    both = judged.unionByName(failed, allowMissingColumns=True)
    return both.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("outlier", F.lit(False))).withColumnRenamed("id", id_col)
