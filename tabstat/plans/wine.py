"""Wine samples: stacking, splits, folds, scaling, design terms and slope inference.

Red and white samples come in two tables with the same columns; the
stacked table tags each row with ``type`` and numbers rows by position
(red rows first, then white, each in file order) as ``row_id``.  Splits,
folds and bootstrap draws are keyed by ``row_id`` and a seed, so they do not
depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions.random import fast_normal_pair
from tabstat.functions.terms import interaction_terms, long_terms, polynomial_terms, squared_columns
from tabstat.operators.distributions import histogram
from tabstat.operators.sampling import assign_folds, stratified_split
from tabstat.operators.summaries import moments
from tabstat.session import ensure_checkpoint_dir
from tabstat.sources.tables import column_profile as profile_columns
from tabstat.sources.tables import read_table, with_file_position

MEASUREMENTS = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "pH", "sulphates", "alcohol",
)
NUMERIC_COLUMNS = MEASUREMENTS + ("quality",)
# Predictors scaled by the standardizer: the measurements other than alcohol, plus quality.
SCALED = tuple(c for c in MEASUREMENTS if c != "alcohol") + ("quality",)
# Regression predictors: the scaled ones plus the 0/1 type code (white = 1).
REGRESSION_PREDICTORS = SCALED + ("type_code",)
# Classification predictors: the eleven measurements (alcohol included) and quality.
CLASSIFICATION_PREDICTORS = MEASUREMENTS + ("quality",)
SEED = 7
TEST_SHARE = 0.2
FOLDS = 5


def wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked wine table with ``type`` and ``row_id`` (red first, file order)."""
    red = read_table(spark, data_dir, "wine_red")
    white = read_table(spark, data_dir, "wine_white")
    n_red = red.count()
    red = with_file_position(red, "row_id").withColumn("type", F.lit("red"))
    white = with_file_position(white, "row_id", offset=n_red).withColumn("type", F.lit("white"))
    return red.unionByName(white)


def with_split(spark: SparkSession, data_dir: str, seed: int = SEED, test: float = TEST_SHARE) -> DataFrame:
    return stratified_split(wine(spark, data_dir), "row_id", ["type"], test=test, seed=seed)


# ---------------------------------------------------------------- stacking, codes, shares


def wine_stack_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red and white samples in one table with a ``type`` column naming the file of origin."""
    red = read_table(spark, data_dir, "wine_red").withColumn("type", F.lit("red"))
    white = read_table(spark, data_dir, "wine_white").withColumn("type", F.lit("white"))
    return red.unionByName(white)


WINE_STACK_TAGGED_SQL = """
SELECT *, 'red' AS type FROM wine_red UNION ALL SELECT *, 'white' FROM wine_white
"""

# Shared SQL: the stacked table with row positions (red first, file order).
_WINE = """(
  SELECT *, (row_number() OVER () - 1)::BIGINT AS row_id, 'red' AS type FROM wine_red
  UNION ALL
  SELECT *, ((SELECT count(*) FROM wine_red) + row_number() OVER () - 1)::BIGINT, 'white' FROM wine_white
)"""


def _hash_sql(seed: int, tag: str, key: str) -> str:
    return f"(('0x' || substr(md5(concat_ws(':', '{seed}', '{tag}', {key}::VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0"


_SPLIT = f"""(
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY type ORDER BY {_hash_sql(SEED, 'split', 'row_id')}, row_id) - 1
                      < floor({TEST_SHARE} * count(*) OVER (PARTITION BY type) + 0.5)
                 THEN 'test' ELSE 'train' END AS split
  FROM {_WINE} w
)"""

WINE_STRATIFIED_SPLIT_SQL = f"SELECT row_id, type, split FROM {_SPLIT} s"


def wine_stratified_split(spark: SparkSession, data_dir: str, test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """80/20 split keeping each type's share: exactly round(0.2 * m) test rows per type."""
    return with_split(spark, data_dir, seed, test).select("row_id", "type", "split")


WINE_TYPE_ORDINAL_CODES_SQL = f"""
SELECT type, (dense_rank() OVER (ORDER BY type) - 1)::INTEGER AS code, count(*)::BIGINT AS n
FROM {_WINE} w GROUP BY type
"""


def wine_type_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical codes for the wine type (red 0, white 1) with row counts."""
    counts = wine_stack_tagged(spark, data_dir).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    # One row per type level: the level list is tiny, so a window over it is cheap.
    return counts.select("type", (F.row_number().over(Window.orderBy("type")) - 1).cast("int").alias("code"), "n")


def type_code(c: str = "type") -> Column:
    """Alphabetical ordinal code of the wine type: red 0, white 1."""
    return F.when(F.col(c) == F.lit("white"), F.lit(1)).when(F.col(c) == F.lit("red"), F.lit(0)).cast("int")


WINE_TYPE_SHARES_SQL = f"""
WITH s AS (SELECT type, split FROM {_SPLIT} x),
c AS (
  SELECT 'all' AS scope, type, count(*) AS n FROM s GROUP BY type
  UNION ALL SELECT split, type, count(*) FROM s GROUP BY split, type
)
SELECT scope, type, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY scope) AS share FROM c
"""


def wine_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of red and white overall and within the training and test rows (one scan)."""
    s = with_split(spark, data_dir)
    c = s.groupingSets([[F.col("type")], [F.col("split"), F.col("type")]], "split", "type").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id(F.col("split"), F.col("type")).alias("_g")
    )
    c = c.select(F.when(F.col("_g") == 2, F.lit("all")).otherwise(F.col("split")).alias("scope"), "type", "n")
    # One row per (scope, type): a handful of rows.
    return c.select("scope", "type", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("scope"))).alias("share"))


WINE_COLUMN_MOMENTS_SQL = "WITH w AS (SELECT * FROM wine_red UNION ALL SELECT * FROM wine_white)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_pop(x) AS std_pop, "
    f"stddev_samp(x) AS std_samp FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM w) t"
    for c in NUMERIC_COLUMNS
)


def wine_column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population and sample std of every numeric column of the stacked table (one pass)."""
    m = moments(wine_stack_tagged(spark, data_dir), NUMERIC_COLUMNS, var_name="column_name", population=True)
    return m.select("column_name", "n", "mean", "std_pop", "std_samp")


# ---------------------------------------------------------------- folds and scaling


def _fold_sql(mode: str) -> str:
    part = "PARTITION BY type" if mode == "stratified" else ""
    return f"""(
  SELECT row_id, type, ((row_number() OVER ({part} ORDER BY {_hash_sql(SEED, 'fold', 'row_id')}, row_id) - 1) % {FOLDS})::INTEGER AS fold
  FROM {_SPLIT} s WHERE split = 'train'
)"""


WINE_FOLD_ASSIGNMENT_SQL = f"SELECT row_id, fold FROM {_fold_sql('plain')} f"
WINE_STRATIFIED_FOLD_ASSIGNMENT_SQL = f"SELECT row_id, fold FROM {_fold_sql('stratified')} f"


def training_folds(spark: SparkSession, data_dir: str, mode: str = "plain", k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Training rows with a ``fold`` column: plain, or stratified by type."""
    train = with_split(spark, data_dir).filter(F.col("split") == F.lit("train"))
    strata = ["type"] if mode == "stratified" else []
    return assign_folds(train, "row_id", k=k, seed=seed, strata=strata)


def wine_fold_assignment(spark: SparkSession, data_dir: str, mode: str = "plain", k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Five folds over the training rows; fold sizes differ by at most one (per type if stratified)."""
    return training_folds(spark, data_dir, mode, k, seed).select("row_id", "fold")


def scaling_parameters(train: DataFrame, cols, ddof: int) -> dict[str, tuple[float | None, float | None]]:
    """Mean and std (divisor n - ddof) of each column over the training rows, in one aggregate."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = train.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), std(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, params: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - m) / s with frozen training parameters; null when x is null or s is 0."""
    out = df
    for c, (m, s) in params.items():
        if m is None or s is None or s == 0:
            out = out.withColumn(c, F.lit(None).cast("double"))
        else:
            out = out.withColumn(c, (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return out


def standardized(spark: SparkSession, data_dir: str, ddof: int = 0) -> DataFrame:
    """The stacked table with its split, predictors scaled by training mean and std."""
    s = with_split(spark, data_dir)
    params = scaling_parameters(s.filter(F.col("split") == F.lit("train")), SCALED, ddof)
    return standardize(s, params)


def _standardize_sql(ddof: int) -> str:
    std = "stddev_pop" if ddof == 0 else "stddev_samp"
    stats = ", ".join(f"avg({c}) AS m_{c}, {std}({c}) AS s_{c}" for c in SCALED)
    scaled = ", ".join(f"(w.{c} - p.m_{c}) / nullif(p.s_{c}, 0) AS {c}" for c in SCALED)
    return f"""(
  WITH w AS (SELECT * FROM {_SPLIT} x), p AS (SELECT {stats} FROM w WHERE split = 'train')
  SELECT w.row_id, w.split, {scaled}, w.alcohol, w.type FROM w, p
)"""


WINE_STANDARDIZE_SQL = f"SELECT * FROM {_standardize_sql(0)} z"


def wine_standardize(spark: SparkSession, data_dir: str, ddof: int = 0) -> DataFrame:
    """Z-score the predictors of both splits with the training rows' mean and std (ddof 0 or 1)."""
    return standardized(spark, data_dir, ddof).select(
        "row_id", "split", *SCALED, "alcohol", "type"
    )


# ---------------------------------------------------------------- design terms


def regression_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled (ddof 0) rows with the type code: the input of the regression designs."""
    return standardized(spark, data_dir, 0).withColumn("type_code", type_code())


WINE_CHOSEN_TERMS_SQL = f"""
SELECT row_id, split, residual_sugar, density, (type = 'white')::INTEGER AS type_code,
       residual_sugar * (type = 'white')::INTEGER AS sugar_x_type, density * density AS density_sq, alcohol
FROM {_standardize_sql(0)} z
"""


def chosen_terms(df: DataFrame) -> DataFrame:
    return df.select(
        "row_id",
        "split",
        "residual_sugar",
        "density",
        "type_code",
        (F.col("residual_sugar") * F.col("type_code")).alias("sugar_x_type"),
        (F.col("density") * F.col("density")).alias("density_sq"),
        "alcohol",
    )


def wine_chosen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hand-picked design: sugar, density, type code, sugar x type and density squared."""
    return chosen_terms(regression_frame(spark, data_dir))


def _long_terms_sql(squares: bool) -> str:
    cols = list(REGRESSION_PREDICTORS)
    terms = [(c, c) for c in cols]
    if squares:
        terms += [(f"{c}^2", f"{c} * {c}") for c in cols]
    terms += [(f"{a}*{b}", f"{a} * {b}") for i, a in enumerate(cols) for b in cols[i + 1:]]
    values = ", ".join(f"('{n}', ({e})::DOUBLE)" for n, e in terms)
    return f"""
WITH z AS (SELECT *, (type = 'white')::INTEGER AS type_code FROM {_standardize_sql(0)} s)
SELECT row_id, t.term, t.value FROM z, LATERAL (VALUES {values}) t(term, value)
"""


WINE_INTERACTION_TERMS_SQL = _long_terms_sql(False)
WINE_POLYNOMIAL_TERMS_SQL = _long_terms_sql(True)


def wine_interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the degree-two interaction design: 12 originals and 66 products per row."""
    df = regression_frame(spark, data_dir)
    return df.select("row_id", long_terms("row_id", interaction_terms(REGRESSION_PREDICTORS)))


def wine_polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the full degree-two design: originals, squares and products (90 per row)."""
    df = regression_frame(spark, data_dir)
    return df.select("row_id", long_terms("row_id", polynomial_terms(REGRESSION_PREDICTORS)))


WINE_SQUARED_TERMS_SQL = f"""
SELECT split, type, {", ".join(f"{c}::DOUBLE AS {c}, ({c} * {c})::DOUBLE AS {c}_sq" for c in CLASSIFICATION_PREDICTORS)}
FROM {_standardize_sql(1)} z
"""


def classification_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled (ddof 1) rows: the input of the wine-type classifiers."""
    return standardized(spark, data_dir, 1).withColumn("quality", F.col("quality").cast("double"))


def wine_squared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classification predictor next to its square (24 predictor columns)."""
    df = classification_frame(spark, data_dir)
    return df.select("split", "type", *squared_columns(CLASSIFICATION_PREDICTORS))


# ---------------------------------------------------------------- slope inference


ALCOHOL_LINE_FIT_SQL = """
WITH w AS (
  SELECT 'red' AS type, density AS x, alcohol AS y FROM wine_red
  UNION ALL SELECT 'white', density, alcohol FROM wine_white
), g AS (
  SELECT type, x, y FROM w UNION ALL SELECT 'all', x, y FROM w
), f AS (
  SELECT type, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy,
         regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my
  FROM g GROUP BY type
)
SELECT type, n::BIGINT AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS sigma
FROM f
"""


def line_fit(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group, with residual std (divisor n - 2).

    Uses only rows where both values are present.  One aggregate of
    centred sums (combined map-side); slope and intercept are null when x is
    constant or n < 2, sigma when n < 3.
    """
    by = by or []
    g = df.groupBy(*by).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("mx"),
        F.regr_avgy(F.col(y), F.col(x)).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return g.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(
            ok & (F.col("n") >= 3),
            F.sqrt(F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)) / (F.col("n") - 2)),
        ).alias("sigma"),
        "sxx",
        "mx",
    )


def alcohol_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of alcohol on density for red, white and all samples (one scan, grouping sets)."""
    w = wine_stack_tagged(spark, data_dir).select("type", "density", "alcohol")
    both = w.select(F.explode(F.array(F.col("type"), F.lit("all"))).alias("type"), "density", "alcohol")
    return line_fit(both, "density", "alcohol", ["type"]).select("type", "n", "slope", "intercept", "sigma")


def bootstrap_slopes(
    df: DataFrame, x: str, y: str, key: str, replicates: int = 5000, seed: int = 32
) -> DataFrame:
    """Parametric bootstrap of the least-squares slope with x held fixed.

    The line and sigma are fitted to ``df``; replicate r redraws
    y* = intercept + slope * x + e with e ~ N(0, sigma) and refits.  Since x
    is fixed, the refit slope is slope + sum((x - mean x) * e) / Sxx, so each
    replicate is one weighted sum of its noise draws: every row emits its
    contribution to every replicate and the sums are combined per replicate
    (partial sums inside each task, so a task ships at most ``replicates``
    rows).  Draws are keyed by (seed, replicate, row key): the result does not
    depend on partitioning.
    """
    rows = df.select(key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    fit = line_fit(rows, "x", "y").first()
    if fit is None or fit["slope"] is None or fit["sigma"] is None:
        return df.sparkSession.createDataFrame([], "replicate int, slope double")
    slope, sigma, sxx, mx = fit["slope"], fit["sigma"], fit["sxx"], fit["mx"]
    # Replicates come in pairs (2j - 1, 2j) that share one keyed hash: Box-Muller
    # turns its two uniforms into two independent normals.
    pairs = (replicates + 1) // 2
    j = F.explode(F.sequence(F.lit(1), F.lit(pairs))).alias("pair")
    z1, z2 = fast_normal_pair(seed, "bootstrap", F.col("pair"), F.col(key))
    w = (F.col("x") - F.lit(mx)) * F.lit(sigma / sxx)
    # Every row expands into ``pairs`` draws, so spread the rows over at least
    # the cluster's default parallelism first (a small input may be one file).
    parts = max(rows.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    sums = (
        rows.repartition(parts, key)
        .select(key, "x", j)
        .groupBy("pair")
        .agg(F.sum(w * z1).alias("d1"), F.sum(w * z2).alias("d2"))
    )
    out = sums.select(
        F.inline(
            F.array(
                F.struct((F.col("pair") * 2 - 1).alias("replicate"), (F.lit(slope) + F.col("d1")).alias("slope")),
                F.struct((F.col("pair") * 2).alias("replicate"), (F.lit(slope) + F.col("d2")).alias("slope")),
            )
        )
    )
    return out.filter(F.col("replicate") <= F.lit(replicates)).select(
        F.col("replicate").cast("int").alias("replicate"), "slope"
    )


def alcohol_slope_bootstrap(
    spark: SparkSession, data_dir: str, type_: str = "red", replicates: int = 5000, seed: int = 32
) -> DataFrame:
    """Bootstrap slopes of alcohol on density for one wine type (red by default)."""
    w = wine(spark, data_dir).filter(F.col("type") == F.lit(type_))
    return bootstrap_slopes(w, "density", "alcohol", "row_id", replicates, seed)


SIDES = ("above", "below", "two-sided")


def tail_probability(slopes: DataFrame, col: str, value: float, sided: str) -> DataFrame:
    """Share of values beyond ``value``: above (>), below (<) or two-sided (|x| > value).

    ``sided`` ignores case; other words raise ValueError.  Two-sided compares
    the absolute value with ``value`` without centring.  prob is null when
    there are no values.
    """
    s = sided.lower()
    if s not in SIDES:
        raise ValueError(f"sided must be one of {SIDES}, not {sided!r}")
    x = F.col(col)
    cond = {"above": x > F.lit(value), "below": x < F.lit(value), "two-sided": F.abs(x) > F.lit(value)}[s]
    return slopes.agg(
        F.lit(s).alias("sided"),
        F.lit(float(value)).alias("value"),
        F.count(F.lit(1)).alias("replicates"),
        F.avg(cond.cast("double")).alias("prob"),
    )


def slope_standard_error(spark: SparkSession, data_dir: str, type_: str = "red") -> tuple[float, float]:
    """Fitted slope and its standard error sigma / sqrt(Sxx) for one wine type."""
    w = wine_stack_tagged(spark, data_dir).filter(F.col("type") == F.lit(type_))
    f = line_fit(w, "density", "alcohol").first()
    return f["slope"], f["sigma"] / math.sqrt(f["sxx"])


def slope_tail_probability(
    spark: SparkSession,
    data_dir: str,
    value: float | None = None,
    sided: str = "above",
    type_: str = "red",
    replicates: int = 5000,
    seed: int = 32,
) -> DataFrame:
    """Share of bootstrap slopes beyond ``value`` (default: fitted slope + 2.5 standard errors)."""
    if value is None:
        b, se = slope_standard_error(spark, data_dir, type_)
        value = b + 2.5 * se
    slopes = alcohol_slope_bootstrap(spark, data_dir, type_, replicates, seed)
    return tail_probability(slopes, "slope", value, sided)


def slope_histogram(
    spark: SparkSession, data_dir: str, bins: int = 40, type_: str = "red", replicates: int = 5000, seed: int = 32
) -> DataFrame:
    """Bootstrap slopes on 40 equal-width bins between their minimum and maximum."""
    # The bin bounds and the counts both read the replicate slopes: compute the
    # (replicates-sized) table once and cut its lineage in the shared folder.
    ensure_checkpoint_dir(spark)
    slopes = alcohol_slope_bootstrap(spark, data_dir, type_, replicates, seed).checkpoint(eager=True)
    out = histogram(slopes, "slope", [], bins=bins, lo=None, hi=None)
    return out.select("bin", "lo", "hi", "n")


# ---------------------------------------------------------------- column profile


_WHITE_TYPES = (
    ("fixed_acidity", "double"), ("volatile_acidity", "double"), ("citric_acid", "double"),
    ("residual_sugar", "double"), ("chlorides", "double"), ("free_sulfur_dioxide", "double"),
    ("total_sulfur_dioxide", "double"), ("density", "double"), ("pH", "double"),
    ("sulphates", "double"), ("alcohol", "double"), ("quality", "int"),
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c})::BIGINT AS non_null, "
    f"count(*)::BIGINT AS rows FROM wine_white"
    for i, (c, t) in enumerate(_WHITE_TYPES)
)


def column_profile(spark: SparkSession, data_dir: str, table: str = "wine_white") -> DataFrame:
    """Name, position, type and non-null count of every column of a table (one scan)."""
    return profile_columns(read_table(spark, data_dir, table))
