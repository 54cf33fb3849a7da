"""Fellegi-Sunter model: prior, u and m estimation, scoring and explanation.

A model is a small table (field, level, m, u) plus a prior lambda.  For a pair
with levels L, its match weight is log2(lambda / (1 - lambda)) plus, over the
fields with a level >= 0, log2(m / u); the match probability is
2^w / (1 + 2^w).

Training follows the usual recipe: lambda from deterministic-rule pairs at an
assumed recall, u from a random pair sample (nearly all non-matches), and m by
expectation-maximisation on the agreement patterns of three training blocks.
EM runs on pattern counts, not pairs: the pattern table has at most
prod(levels per field + 1) rows (317,520 for the seven fields here) whatever
the data size, so after one aggregation over the training pairs every EM
step is arithmetic on a table of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators.blocking import Unmade
from kinlink.operators.compare import FIELDS, LEVEL_COLUMNS, LEVEL_FIELDS, MAX_LEVEL, comparison_pool

FIELD_LEVEL = dict(LEVEL_FIELDS)
# Fields whose m stays fixed in each training session (they form its block).
SESSION_FIXED = {1: {"first_name", "last_name"}, 2: {"date_of_birth"}, 3: {"postcode"}}
# Upper bound on the number of distinct agreement patterns (levels -1..max per field).
MAX_PATTERNS = math.prod(MAX_LEVEL[f] + 2 for f in FIELDS)

U_FLOOR = 1e-6
DETERMINISTIC_RECALL = 0.6


@dataclass
class Model:
    """Trained or given model parameters: {field: {level: (m, u)}} and prior."""
    params: dict
    prior: float

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(f, lv, float(m), float(u), float(self.prior))
                for f in FIELDS for lv, (m, u) in sorted(self.params.get(f, {}).items())]
        return spark.createDataFrame(rows, "field string, level int, m double, u double, prior double")

    @staticmethod
    def from_df(model: DataFrame, prior: float) -> "Model":
        # the model table has at most one row per field and level (bounded)
        params: dict = {}
        for r in model.select("field", "level", "m", "u").collect():
            params.setdefault(r["field"], {})[int(r["level"])] = (float(r["m"]), float(r["u"]))
        return Model(params, prior)


def _log2(p: float) -> float:
    """log2, with the logarithm of an impossible event as minus infinity."""
    return math.log2(p) if p > 0 else -math.inf


def prior_weight(prior: float) -> float:
    """log2 odds of the prior; infinite when no pair or every pair is a match."""
    return _log2(prior) - _log2(1.0 - prior)


def field_weight(model: Model, field: str) -> Column:
    """log2(m/u) of the pair's level for ``field``; 0 for level -1 or unknown.

    A lookup in a literal array indexed by the level: the level expression is
    referenced once, so generated code stays small even when Catalyst inlines
    the comparison into a filter on the probability.
    """
    level = F.col(FIELD_LEVEL[field])
    params = model.params.get(field, {})
    if not params:
        return F.lit(0.0)
    top = max(params)
    weights = [0.0] + [_log2(params[lv][0]) - _log2(params[lv][1]) if lv in params else 0.0
                       for lv in range(top + 1)]
    table = F.array(*[F.lit(w) for w in weights])
    return F.coalesce(F.try_element_at(table, (level + 2).cast("int")), F.lit(0.0))


def probability(weight: Column) -> Column:
    """2^w / (1 + 2^w), computed stably for large |w|."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(2.0), -weight))


def score_pairs(vectors: DataFrame, model: Model) -> DataFrame:
    """Match weight and probability for every pair of comparison vectors."""
    weight = F.lit(prior_weight(model.prior))
    for f in FIELDS:
        weight = weight + field_weight(model, f)
    return (vectors.select("id_l", "id_r", *LEVEL_COLUMNS)
            .withColumn("match_weight", weight)
            .withColumn("match_probability", probability(F.col("match_weight"))))


def with_frequencies(pool: DataFrame, tf: DataFrame) -> DataFrame:
    """A ``comparison_pool`` with the frequencies of each record's last name and postcode.

    They join the records, not the pairs: a common surname meets its row once a record."""
    tf_ln = tf.filter(F.col("field") == "last_name").select(F.col("value").alias("last_name"), F.col("tf").alias("_tf_ln"))
    tf_pc = tf.filter(F.col("field") == "postcode").select(F.col("value").alias("_pc"), F.col("tf").alias("_tf_pc"))
    return pool.join(tf_ln, "last_name", "left").join(tf_pc, "_pc", "left")


def score_pairs_tf(vectors: DataFrame, records: DataFrame, tf: DataFrame, model: Model, unseen: dict[str, float] | None = None) -> DataFrame:
    """Scores where exact last-name / postcode agreement uses the value's
    frequency in place of u: log2(m / tf).

    Vectors of pairs made from a pool ``with_frequencies`` carry these and need no join.
    ``unseen`` gives the frequency of last_name and postcode values that ``tf`` doesn't have."""
    carried = ["_tf_ln_l", "_tf_ln_r", "_tf_pc_l", "_tf_pc_r"]
    if set(carried) <= set(vectors.columns):
        # used only where both sides have the same value, so either side's frequency will do
        wide, (seen_ln, seen_pc) = vectors, (F.coalesce(*carried[:2]), F.coalesce(*carried[2:]))
    else:
        pool = with_frequencies(comparison_pool(records, ["last_name", "postcode"]), tf)
        wide = vectors.join(pool.select(F.col("source_record_id").alias("id_l"), "_tf_ln", "_tf_pc"), "id_l")
        seen_ln, seen_pc = F.col("_tf_ln"), F.col("_tf_pc")
    if unseen:
        seen_ln, seen_pc = F.coalesce(seen_ln, F.lit(unseen["last_name"])), F.coalesce(seen_pc, F.lit(unseen["postcode"]))
    m_ln = model.params["last_name"][4][0]
    m_pc = model.params["postcode"][4][0]
    weight = F.lit(prior_weight(model.prior))
    for f in FIELDS:
        w = field_weight(model, f)
        if f == "last_name":
            w = F.when(F.col("last_name_level") == 4, F.log2(F.lit(m_ln) / seen_ln)).otherwise(w)
        if f == "postcode":
            w = F.when(F.col("postcode_level") == 4, F.log2(F.lit(m_pc) / seen_pc)).otherwise(w)
        weight = weight + w
    return wide.select("id_l", "id_r", weight.alias("match_weight"),
                       probability(weight).alias("match_probability"))


def predictions(scored: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Scored pairs with probability at least ``threshold``."""
    return (scored.filter(F.col("match_probability") >= threshold)
            .select("id_l", "id_r", "match_weight", "match_probability"))


def match_edges(scored: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs strong enough to join two records into one person."""
    return (scored.filter(F.col("match_probability") >= threshold)
            .select("id_l", "id_r", "match_probability"))


def weight_breakdown(scored: DataFrame, model: Model) -> DataFrame:
    """Per pair: the prior's weight and each field's level and weight (long form)."""
    parts = [F.struct(F.lit("prior").alias("field"), F.lit(None).cast("int").alias("level"),
                      F.lit(prior_weight(model.prior)).alias("weight"))]
    for f in FIELDS:
        parts.append(F.struct(F.lit(f).alias("field"), F.col(FIELD_LEVEL[f]).alias("level"),
                              field_weight(model, f).alias("weight")))
    return (scored.select("id_l", "id_r", F.explode(F.array(*parts)).alias("_p"))
            .select("id_l", "id_r", "_p.field", "_p.level", "_p.weight"))


# ---------------------------------------------------------------- training

def prior_estimate(n_records: DataFrame | int, deterministic: DataFrame | Unmade) -> DataFrame:
    """records, deterministic_pairs and prior = min(1, d / (0.6 n(n-1)/2))."""
    spark = (deterministic.records if isinstance(deterministic, Unmade) else deterministic).sparkSession
    n = n_records if isinstance(n_records, int) else n_records.count()
    d = deterministic.count()
    prior = None if n < 2 else min(1.0, d / (DETERMINISTIC_RECALL * n * (n - 1) / 2.0))
    return spark.createDataFrame([(n, d, prior)], "records bigint, deterministic_pairs bigint, prior double")


def u_estimate(sample_vectors: DataFrame) -> DataFrame:
    """(field, level, pairs, u) from the levels of a random pair sample."""
    stack = ", ".join(f"'{f}', `{c}`" for f, c in LEVEL_FIELDS)
    long = sample_vectors.select(F.expr(f"stack({len(FIELDS)}, {stack}) as (field, level)")) \
        .filter(F.col("level") >= 0)
    counts = long.groupBy("field", "level").agg(F.count(F.lit(1)).alias("pairs"))
    totals = counts.groupBy("field").agg(F.sum("pairs").alias("_t"))
    return counts.join(totals, "field").select("field", "level", "pairs",
                                               (F.col("pairs") / F.col("_t")).alias("u"))


def pattern_counts(training_vectors: DataFrame) -> DataFrame:
    """(session, seven levels, pairs) of training pairs, one by one or ``counted`` where they were compared."""
    pairs = F.sum("pairs") if "pairs" in training_vectors.columns else F.count(F.lit(1))
    return training_vectors.groupBy("session", *LEVEL_COLUMNS).agg(pairs.alias("pairs"))


def em_step(patterns: DataFrame, model: DataFrame, prior: float) -> DataFrame:
    """One EM step on one session's pattern counts with u held fixed.

    The model table is bounded (one row per field and level), so its values
    become literal CASE expressions; the step is two aggregations over the
    pattern table.
    """
    m = Model.from_df(model, prior)
    log_a = F.lit(_log2(prior))
    log_b = F.lit(_log2(1.0 - prior))
    for f in FIELDS:
        level = F.col(FIELD_LEVEL[f])
        la = F.lit(0.0)
        lb = F.lit(0.0)
        for lv, (mv, uv) in sorted(m.params.get(f, {}).items()):
            la = F.when(level == lv, F.lit(_log2(mv))).otherwise(la)
            lb = F.when(level == lv, F.lit(_log2(uv))).otherwise(lb)
        log_a = log_a + la
        log_b = log_b + lb
    w = probability(log_a - log_b)
    weighted = patterns.withColumn("_cw", F.col("pairs") * w)
    new_prior = weighted.agg((F.sum("_cw") / F.sum("pairs")).alias("prior"))
    stack = ", ".join(f"'{f}', `{c}`" for f, c in LEVEL_FIELDS)
    long = weighted.select("_cw", F.expr(f"stack({len(FIELDS)}, {stack}) as (field, level)")) \
        .filter(F.col("level") >= 0)
    num = long.groupBy("field", "level").agg(F.sum("_cw").alias("_num"))
    den = long.groupBy("field").agg(F.sum("_cw").alias("_den"))
    out = (model.select("field", "level", F.col("m").alias("_old"), "u")
           .join(num, ["field", "level"], "left").join(den, "field", "left")
           .crossJoin(new_prior))
    new_m = F.when(F.col("_den") > 0, F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_den")).otherwise(F.col("_old"))
    return out.select("field", "level", new_m.alias("m"), "u", "prior")


def _initial_m(field: str) -> dict:
    top = MAX_LEVEL[field]
    rest = 0.1 / top
    return {lv: (0.9 if lv == top else rest) for lv in range(top + 1)}


def _em_session(levels, counts, fixed: set, m: dict, u: dict, prior: float,
                tol: float = 1e-4, max_steps: int = 25) -> dict:
    """EM on one session's (bounded) pattern arrays; returns the updated m."""
    import numpy as np
    lam = min(max(prior, 1e-12), 1 - 1e-12)  # EM needs both kinds of pairs to start from
    n_fields = len(FIELDS)
    m = {f: dict(v) for f, v in m.items()}
    for _ in range(max_steps):
        log_a = np.full(len(counts), math.log(lam))
        log_b = np.full(len(counts), math.log(1.0 - lam))
        for j in range(n_fields):
            f = FIELDS[j]
            lv = levels[:, j]
            mv = np.array([m[f].get(int(x), 1e-12) if x >= 0 else 1.0 for x in lv])
            uv = np.array([u[f].get(int(x), U_FLOOR) if x >= 0 else 1.0 for x in lv])
            log_a += np.log(mv)
            log_b += np.log(uv)
        w = 1.0 / (1.0 + np.exp(np.clip(log_b - log_a, -700, 700)))
        cw = counts * w
        lam = float(min(max(cw.sum() / counts.sum(), 1e-12), 1 - 1e-12))
        moved = 0.0
        for j in range(n_fields):
            f = FIELDS[j]
            if f in fixed:
                continue
            lv = levels[:, j]
            den = cw[lv >= 0].sum()
            if den <= 0:
                continue
            for level in m[f]:
                new = float(cw[lv == level].sum() / den)
                moved = max(moved, abs(new - m[f][level]))
                m[f][level] = new
        if moved <= tol:
            break
    return m


def em_train(patterns: DataFrame, u_table: DataFrame, prior: float) -> Model:
    """Train m by EM per session; u from ``u_table`` with a floor for unseen levels.

    Each session keeps the m of its own blocking fields; a level's final m is
    the mean over the sessions that trained it.  The pattern table is
    aggregated and bounded (at most ``MAX_PATTERNS`` rows), so EM runs on the
    driver after one collect.
    """
    import numpy as np
    u_rows = u_table.select("field", "level", "u").collect()  # bounded: fields x levels
    u: dict = {f: {} for f in FIELDS}
    for r in u_rows:
        u[r["field"]][int(r["level"])] = float(r["u"])
    for f in FIELDS:
        for lv in range(MAX_LEVEL[f] + 1):
            u[f][lv] = max(u[f].get(lv, 0.0), U_FLOOR)
        s = sum(u[f].values())
        u[f] = {lv: v / s for lv, v in u[f].items()}
    n_patterns = patterns.count()
    if n_patterns > 3 * MAX_PATTERNS:
        raise RuntimeError(f"pattern table has {n_patterns} rows, more than the bound")
    rows = patterns.collect()
    trained: dict = {f: {lv: [] for lv in range(MAX_LEVEL[f] + 1)} for f in FIELDS}
    for session, fixed in SESSION_FIXED.items():
        sel = [r for r in rows if r["session"] == session]
        if not sel:
            continue
        levels = np.array([[r[c] for c in LEVEL_COLUMNS] for r in sel], dtype=np.int64)
        counts = np.array([r["pairs"] for r in sel], dtype=np.float64)
        start = {f: _initial_m(f) for f in FIELDS}
        m = _em_session(levels, counts, fixed, start, u, prior)
        for f in FIELDS:
            if f in fixed:
                continue
            for lv, v in m[f].items():
                trained[f][lv].append(v)
    params = {}
    for f in FIELDS:
        ms = {lv: (sum(v) / len(v) if v else _initial_m(f)[lv]) for lv, v in trained[f].items()}
        ms = {lv: max(v, U_FLOOR) for lv, v in ms.items()}
        s = sum(ms.values())
        params[f] = {lv: (ms[lv] / s, u[f][lv]) for lv in ms}
    return Model(params, prior)
