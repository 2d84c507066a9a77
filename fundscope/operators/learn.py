"""Learned views of the history: missing sectors, unusual yields and likely exits.

Each model is fitted and applied with distributed Spark jobs (grouped counts, windows and
Spark ML), never by pulling the history to one machine.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.diff import snapshot_sequence
from fundscope.schema import SNAPSHOT_KEY
from fundscope.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


# ---- sector imputation ----------------------------------------------------------------


def _issuer_words(name):
    """The name's leading word, upper-cased: usually the issuer ('MEXICO', 'PETROBRAS')."""
    return F.upper(F.regexp_extract(name, r"^\s*([^\s,]+)", 1))


# Evidence levels, most specific first: the same bond, the same name in any case, the same
# issuer ticker and country, the same issuer ticker, the same country. A row is predicted
# from the first level that has seen its key.
SECTOR_LEVELS = {
    "bond": ["ticker", "name"],
    "name": ["_name_key"],
    "ticker_location": ["ticker", "location"],
    "ticker": ["ticker"],
    "issuer": ["_issuer"],
    "location": ["location"],
}


def _with_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_name_key": F.translate(F.trim(F.col("name")), _LOWER, _UPPER),
            "_issuer": _issuer_words(F.col("name")),
        }
    )


def fit_sector_model(labelled: DataFrame) -> tuple[dict[str, DataFrame], tuple[str, float] | None]:
    """Per evidence level, the majority sector of each key and its share of the key's rows,
    plus the overall majority sector and its share (``None`` without labelled rows).

    Counting is one grouped aggregation per level, combined in each task before the
    shuffle; the per-key ranking then sees one row per (key, sector).
    """
    rows = _with_keys(labelled.filter(F.col("sector").isNotNull()))
    model = {}
    for level, cols in SECTOR_LEVELS.items():
        counts = rows.dropna(subset=cols).groupBy(*cols, "sector").agg(F.count(F.lit(1)).alias("_n"))
        rank = Window.partitionBy(*cols).orderBy(F.desc("_n"), F.asc("sector"))
        model[level] = (
            counts.withColumns(
                {"_rank": F.row_number().over(rank), "_total": F.sum("_n").over(Window.partitionBy(*cols))}
            )
            .filter(F.col("_rank") == 1)
            .select(*cols, F.col("sector").alias(f"_s_{level}"), (F.col("_n") / F.col("_total")).alias(f"_c_{level}"))
        )
    totals = rows.groupBy("sector").agg(F.count(F.lit(1)).alias("_n"))
    top = totals.orderBy(F.desc("_n"), F.asc("sector")).first()
    overall = None
    if top is not None:
        overall = (top["sector"], top["_n"] / rows.count())
    return model, overall


def predict_sector(model: dict[str, DataFrame], overall: tuple[str, float] | None, rows: DataFrame) -> DataFrame:
    """``id, predicted_sector, confidence`` for ``rows`` from the first evidence level
    that knows the row's key; the overall majority sector when none does."""
    out = _with_keys(rows)
    for level, cols in SECTOR_LEVELS.items():
        out = out.join(model[level], cols, "left")
    levels = list(SECTOR_LEVELS)
    sector = F.coalesce(*[F.col(f"_s_{lv}") for lv in levels], F.lit(overall[0] if overall else None))
    confidence = F.coalesce(
        *[F.when(F.col(f"_s_{lv}").isNotNull(), F.col(f"_c_{lv}")) for lv in levels],
        F.lit(overall[1] if overall else None),
    )
    return out.select("id", sector.alias("predicted_sector"), confidence.cast("double").alias("confidence"))


def sector_imputation(h: DataFrame) -> DataFrame:
    """Predict the sector of every stored row whose sector is missing, learned from the
    rows that have one."""
    model, overall = fit_sector_model(h)
    return predict_sector(model, overall, h.filter(F.col("sector").isNull()))


# ---- yield anomalies ------------------------------------------------------------------

# Modified z-score of Iglewicz and Hoaglin, flagged above 3.5: 0.6745 * (x - median) / MAD, or
# (x - median) / (1.253314 * mean absolute deviation) where the MAD is 0.
MAD_SCALE = 0.6745
MEAN_AD_SCALE = 1.253314
ANOMALY_Z = 3.5

# Peer groups, closest first. A yield is judged by the first one that can judge it.
PEER_GROUPS = {"country": ["date_of_pull", "location"], "date": ["date_of_pull"], "history": []}


def _peer_statistics(rows: DataFrame, cols: list[str], name: str, min_peers: int) -> DataFrame:
    """One row per peer group that can judge a yield (enough yields, not all equal): its
    ``cols`` and a struct called ``name``."""
    medians = rows.groupBy(*cols).agg(
        F.percentile_approx("ytm_pct", 0.5, 10_000).alias("peer_median"), F.count(F.lit(1)).alias("peers")
    )
    dev = F.abs(F.col("ytm_pct") - F.col("peer_median"))
    both = rows.join(medians, cols) if cols else rows.crossJoin(F.broadcast(medians))
    spread = both.groupBy(*cols, "peer_median", "peers").agg(
        F.percentile_approx(dev, 0.5, 10_000).alias("peer_mad"), F.avg(dev).alias("mean_ad")
    )
    stats = F.struct("peer_median", "peer_mad", "mean_ad", "peers", F.lit(name).alias("peer_group"))
    return spread.filter((F.col("peers") >= min_peers) & (F.col("mean_ad") > 0)).select(*cols, stats.alias(name))


def yield_anomalies(h: DataFrame, min_peers: int = 5, threshold: float = ANOMALY_Z) -> DataFrame:
    """Stored yields far from those of comparable bonds.

    Peers are the rows of the same pull date and country with a yield, across all funds.
    Where these are fewer than ``min_peers`` or all equal, or the row has no country, the
    peers are all yields of the date, and failing that the whole history; ``peer_group``
    tells which. The peers' median and median absolute deviation (both sketch-based
    percentiles, merged across tasks, so a crowded country costs no more) give each yield
    a robust z-score; where at least half of the peers are equal and that deviation is 0,
    the mean absolute deviation takes its place. Rows scoring above ``threshold`` are
    returned with the peer statistics.
    """
    rows = h.filter(F.col("ytm_pct").isNotNull())
    scored = rows
    for name, cols in PEER_GROUPS.items():
        known = [F.col(c).isNotNull() for c in cols]
        stats = _peer_statistics(rows.filter(reduce(and_, known, F.lit(True))), cols, name, min_peers)
        scored = scored.join(stats, cols, "left") if cols else scored.join(F.broadcast(stats), how="left")
    off = F.col("ytm_pct") - F.col("peer_median")
    scored = scored.withColumn("_peers", F.coalesce(*PEER_GROUPS)).select("*", "_peers.*").withColumn(
        "robust_z",
        F.when(F.col("peer_mad") > 0, F.lit(MAD_SCALE) * off / F.col("peer_mad")).otherwise(
            off / (F.lit(MEAN_AD_SCALE) * F.col("mean_ad"))
        ),
    )
    return scored.filter(F.abs("robust_z") > threshold).select(
        "id", "etf_code", "date_of_pull", "ticker", "name", "location", "ytm_pct", "peer_median", "peer_mad",
        "robust_z", "peers", "peer_group",
    )


# ---- exit prediction ------------------------------------------------------------------

EXIT_FEATURES = ["relative_weight", "weight_pct_f", "ytm_pct_f", "held_snapshots", "weight_change_f", "has_weight"]


def exit_examples(h: DataFrame) -> DataFrame:
    """One row per holding (fund, date, security with ticker and name) with features and,
    where the fund has a next stored snapshot, ``exited``: whether the security is absent
    from it.

    Features: the holding's weight relative to the largest weight of its snapshot, its
    weight and yield (0 when missing, with a flag), how many consecutive stored snapshots
    it has been held, and its weight change since the previous snapshot.

    Holdings move twice: once to their snapshot, and once to their security, whose neighbouring
    rows tell what the snapshots before and after held.
    """
    seq = snapshot_sequence(h)
    nxt = seq.withColumn("next_date", F.lead("date_of_pull").over(Window.partitionBy("etf_code").orderBy("date_of_pull")))
    security = Window.partitionBy("etf_code", "ticker", "name").orderBy("snap_idx")
    feats = (
        h.filter(F.col("ticker").isNotNull() & F.col("name").isNotNull())
        .select(*SNAPSHOT_KEY, "ticker", "name", "weight_pct", "ytm_pct")
        .repartition(*SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, "ticker", "name")
        .agg(F.sum("weight_pct").alias("weight"), F.avg("ytm_pct").alias("ytm"))
        .withColumn("_max_weight", F.max("weight").over(Window.partitionBy(*SNAPSHOT_KEY)))
        .join(nxt.select(*SNAPSHOT_KEY, "snap_idx", "next_date"), SNAPSHOT_KEY)
        .withColumn(
            "relative_weight",
            F.coalesce(F.when(F.col("_max_weight") > 0, F.col("weight") / F.col("_max_weight")), F.lit(0.0)),
        )
        .drop("_max_weight")
        .withColumns(
            {
                "_island": F.col("snap_idx") - F.row_number().over(security),
                "_seen_next": F.lead("snap_idx").over(security) == F.col("snap_idx") + 1,
                "_prev_weight": F.when(F.lag("snap_idx").over(security) == F.col("snap_idx") - 1, F.lag("weight").over(security)),
            }
        )
        .withColumn(
            "held_snapshots",
            F.row_number().over(Window.partitionBy("etf_code", "ticker", "name", "_island").orderBy("snap_idx")).cast("double"),
        )
    )
    return feats.select(
        *SNAPSHOT_KEY,
        "ticker",
        "name",
        "next_date",
        "relative_weight",
        F.coalesce("weight", F.lit(0.0)).alias("weight_pct_f"),
        F.coalesce("ytm", F.lit(0.0)).alias("ytm_pct_f"),
        "held_snapshots",
        (F.coalesce("weight", F.lit(0.0)) - F.coalesce("_prev_weight", F.lit(0.0))).alias("weight_change_f"),
        F.col("weight").isNotNull().cast("double").alias("has_weight"),
        F.when(F.col("next_date").isNotNull(), (~F.coalesce("_seen_next", F.lit(False))).cast("double")).alias("exited"),
    )


def fit_exit_model(examples: DataFrame):
    """A logistic regression of ``exited`` on the features, fitted with Spark ML."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = examples.filter(F.col("exited").isNotNull())
    stages = [
        VectorAssembler(inputCols=EXIT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="exited", maxIter=50, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(train)


def exit_probability(model, examples: DataFrame) -> DataFrame:
    """``etf_code, date_of_pull, ticker, name, exit_probability`` for ``examples``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(examples)
    return scored.select(
        *SNAPSHOT_KEY, "ticker", "name", vector_to_array("probability")[1].alias("exit_probability")
    )


def exit_prediction(h: DataFrame) -> DataFrame:
    """For each fund's latest stored snapshot, the probability that each holding is gone by
    the next snapshot, from a model trained on every earlier pair of consecutive
    snapshots. A history without such a pair teaches nothing and gives no rows.

    Fitting reads the examples several times, so they are written once."""
    examples = materialize(exit_examples(h), "exit-examples")
    if examples.filter(F.col("exited").isNotNull()).isEmpty():
        return examples.limit(0).select(*SNAPSHOT_KEY, "ticker", "name", F.lit(0.0).alias("exit_probability"))
    model = fit_exit_model(examples)
    return exit_probability(model, examples.filter(F.col("next_date").isNull()))
