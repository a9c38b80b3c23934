"""Matching encounters without a usable NPI to clinicians.

* Fellegi-Sunter weights estimated by expectation-maximisation over candidate pairs;
* a logistic-regression score learned from steward reviews.

Candidate pairs are always formed between distinct encounter profiles and distinct registry
listings that share a blocking key, never between raw rows. Names are compared where the
standardised site and the surname's first letter agree, addresses where surname and state
agree: a field can't be weighed among pairs that were chosen by it. The empty site never
blocks. Only aggregates of bounded size (one row per comparison pattern) reach the driver.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import EMPTY_SITE_ID, standardized_fields
from provmesh.functions.names import first_initial, jaccard, surname, word_set
from provmesh.operators.activity import current_encounters
from provmesh.operators.standardize import trimmed_valid_npi


def _std_site(address: str, abbreviations: Column) -> Column:
    return standardized_fields(address, abbreviations)["std_site_id"]


# --- comparison vectors ----------------------------------------------------------------------

def encounter_profiles(encounters: DataFrame, abbreviations: Column) -> DataFrame:
    """Distinct encounter profiles (name, location, site, specialty, NPI) with row counts."""
    return (encounters.select(
                trimmed_valid_npi(F.col("treating_provider_npi")).alias("e_npi"),
                surname("treating_provider_name").alias("e_surname"),
                first_initial("treating_provider_name").alias("e_initial"),
                word_set("encounter_location_name").alias("e_words"),
                F.upper(F.btrim("treating_specialty")).alias("e_specialty"),
                _std_site("encounter_location_address", abbreviations).alias("site"))
            .where((F.col("site") != EMPTY_SITE_ID) & F.col("e_surname").isNotNull())
            .groupBy("e_npi", "e_surname", "e_initial", "e_words", "e_specialty", "site")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("block", F.substring("e_surname", 1, 1)))


def registry_listings(registry: DataFrame, abbreviations: Column) -> DataFrame:
    """Distinct registry listings (NPI, name parts, practice words, specialty, site)."""
    return (registry.select(
                trimmed_valid_npi(F.col("npi")).alias("r_npi"),
                surname("provider_name").alias("r_surname"),
                first_initial("provider_name").alias("r_initial"),
                word_set("practice_name").alias("r_words"),
                F.upper(F.btrim("primary_specialty")).alias("r_specialty"),
                _std_site("practice_address", abbreviations).alias("site"))
            .where(F.col("r_npi").isNotNull() & (F.col("site") != EMPTY_SITE_ID)
                   & F.col("r_surname").isNotNull())
            .distinct()
            .withColumn("block", F.substring("r_surname", 1, 1)))


def _level(cond_missing: Column, levels: list[tuple[Column, int]]) -> Column:
    out = F.when(cond_missing, F.lit(-1))
    for cond, lvl in levels:
        out = out.when(cond, F.lit(lvl))
    return out.otherwise(F.lit(0))


COMPARISONS = ["surname", "first_initial", "location_name", "specialty"]


def comparison_vectors(profiles: DataFrame, listings: DataFrame) -> DataFrame:
    """Candidate pairs blocked on (standardised site, surname initial), one level per comparison.

    Levels: surname 2 exact, 1 within edit distance 2, 0 different; initial, location
    words (Jaccard at least 0.5) and specialty 1 agree, 0 disagree; -1 means missing.
    """
    pairs = profiles.join(listings, ["site", "block"])
    lev = F.levenshtein("e_surname", "r_surname")
    return pairs.select(
        "e_npi", "r_npi", "rows",
        _level(F.col("e_surname").isNull() | F.col("r_surname").isNull(),
               [(F.col("e_surname") == F.col("r_surname"), 2), (lev <= 2, 1)]).alias("surname"),
        _level(F.col("e_initial").isNull() | F.col("r_initial").isNull(),
               [(F.col("e_initial") == F.col("r_initial"), 1)]).alias("first_initial"),
        _level(jaccard(F.col("e_words"), F.col("r_words")).isNull(),
               [(jaccard(F.col("e_words"), F.col("r_words")) >= 0.5, 1)]).alias("location_name"),
        _level(F.col("e_specialty").isNull() | F.col("r_specialty").isNull(),
               [(F.col("e_specialty") == F.col("r_specialty"), 1)]).alias("specialty"))


ADDRESS_COMPARISONS = ["first_initial", "address_line", "city", "postal_code", "specialty"]


def _placed_names(df: DataFrame, npi: str, name: str, specialty: str, address: str, abbreviations: Column,
                  prefix: str) -> DataFrame:
    """Distinct (NPI, surname, initial, specialty, standardised address) with row counts."""
    std = standardized_fields(address, abbreviations)
    fields = {"npi": trimmed_valid_npi(F.col(npi)), "initial": first_initial(name), "specialty": F.upper(F.btrim(specialty)),
              "line": std["std_line1"], "city": std["std_city"], "postal": std["std_postal"]}
    keys = {"surname": surname(name), "state": std["std_state"]}
    rows = df.select(*[c.alias(k) for k, c in keys.items()], *[c.alias(f"{prefix}_{k}") for k, c in fields.items()])
    return (rows.where("surname IS NOT NULL AND state <> ''")
            .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(f"{prefix}_rows")))


def address_vectors(encounters: DataFrame, registry: DataFrame, abbreviations: Column) -> DataFrame:
    """Pairs with equal surname and state, one level per address field, first initial and specialty.

    Levels: address line 2 equal, 1 within edit distance 3, 0 different; postal code 2 equal, 1 with the same
    first three digits, 0 different; city, initial and specialty 1 agree, 0 disagree; -1 means missing.
    """
    seen = _placed_names(encounters, "treating_provider_npi", "treating_provider_name", "treating_specialty",
                         "encounter_location_address", abbreviations, "e")
    listed = _placed_names(registry, "npi", "provider_name", "primary_specialty", "practice_address", abbreviations,
                           "r").where("r_npi IS NOT NULL")

    def level(field, *looser):
        e, r = F.col(f"e_{field}"), F.col(f"r_{field}")
        return _level(F.coalesce((e == "") | (r == ""), F.lit(True)), [(e == r, len(looser) + 1), *looser])
    return seen.join(listed, ["surname", "state"]).select(
        "e_npi", "r_npi", F.col("e_rows").alias("rows"), level("initial").alias("first_initial"),
        level("line", (F.levenshtein("e_line", "r_line") <= 3, 1)).alias("address_line"), level("city").alias("city"),
        level("postal", (F.substring("e_postal", 1, 3) == F.substring("r_postal", 1, 3), 1)).alias("postal_code"),
        level("specialty").alias("specialty"))


# --- expectation-maximisation ------------------------------------------------------------------

def em_weights(vectors: DataFrame, comparisons: list[str] = COMPARISONS, iterations: int = 10_000,
               tol: float = 1e-7) -> DataFrame:
    """Fellegi-Sunter m and u probabilities per comparison level, estimated by EM.

    The pairs are first reduced in Spark to one weighted row per comparison pattern (at
    most 3*4*3*4*3 combinations, missing included), so each EM step runs over that small table.
    Missing levels contribute nothing to a pair's likelihood. Steps end when they change the
    probabilities by less than ``tol``; a warning tells if ``iterations`` steps were not enough.
    Without pairs there are no weights.
    """
    patterns = (vectors.groupBy(*comparisons).agg(F.sum("rows").alias("w")).collect())
    spark, columns = vectors.sparkSession, ("field string, level string, m_probability double, "
                                            "u_probability double, match_weight double")
    if not patterns:
        return spark.createDataFrame([], columns)
    levels = {c: sorted({r[c] for r in patterns if r[c] >= 0}) for c in comparisons}
    top = {c: max(v) if v else 0 for c, v in levels.items()}
    # start: agreement is likely among matches and unlikely among non-matches
    m = {c: {lv: (0.9 if lv == top[c] else 0.1 / max(1, len(levels[c]) - 1)) for lv in levels[c]}
         for c in comparisons}
    u = {c: {lv: (0.1 if lv == top[c] else 0.9 / max(1, len(levels[c]) - 1)) for lv in levels[c]}
         for c in comparisons}
    prior = 0.1
    total = sum(r["w"] for r in patterns)
    for _ in range(iterations):
        post = []
        for r in patterns:
            pm, pu = prior, 1 - prior
            for c in comparisons:
                if r[c] >= 0:
                    pm *= m[c][r[c]]
                    pu *= u[c][r[c]]
            post.append(pm / (pm + pu) if pm + pu > 0 else 0.0)
        new_prior = sum(p * r["w"] for p, r in zip(post, patterns)) / total
        new_m, new_u = {}, {}
        for c in comparisons:
            # Half a pair for each level keeps the weights of unseen levels finite.
            mw = {lv: 0.5 for lv in levels[c]}
            uw = {lv: 0.5 for lv in levels[c]}
            for p, r in zip(post, patterns):
                if r[c] >= 0:
                    mw[r[c]] += p * r["w"]
                    uw[r[c]] += (1 - p) * r["w"]
            sm, su = sum(mw.values()), sum(uw.values())
            new_m[c] = {lv: v / sm for lv, v in mw.items()}
            new_u[c] = {lv: v / su for lv, v in uw.items()}
        delta = abs(new_prior - prior) + sum(abs(new_m[c][lv] - m[c][lv]) for c in comparisons
                                             for lv in levels[c])
        prior, m, u = new_prior, new_m, new_u
        if delta < tol:
            break
    else:
        warnings.warn(f"match weights still changed by {delta:.1e} after {iterations} steps")
    rows = [(c, str(lv), float(m[c][lv]), float(u[c][lv]), math.log2(m[c][lv] / u[c][lv]))
            for c in comparisons for lv in levels[c]]
    rows.append(("match_prior", "all", float(prior), float(1 - prior), math.log2(prior / (1 - prior))))
    return spark.createDataFrame(rows, columns)


def score_pairs(vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """Total match weight of each candidate pair (sum of its levels' weights)."""
    total = None
    w = {(r["field"], r["level"]): r["match_weight"] for r in weights.collect()}
    for c in (c for c in vectors.columns if any(field == c for field, _ in w)):
        expr = F.lit(0.0)
        for (field, level), weight in w.items():
            if field == c:
                expr = F.when(F.col(c).cast("string") == level, F.lit(weight)).otherwise(expr)
        total = expr if total is None else total + expr
    return vectors.withColumn("match_weight", total)


# --- learning from steward reviews ---------------------------------------------------------------

FEATURES = ["f_surname_exact", "f_surname_close", "f_initial", "f_same_site", "f_same_city",
            "f_same_postal", "f_location_words", "f_specialty"]


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest decision per (record, candidate): greatest reviewed_ts, then review_id."""
    return (reviews.groupBy("record_id", "candidate_npi")
            .agg(F.max_by("decision", F.struct("reviewed_ts", "review_id")).alias("label"),
                 F.max_by("reviewed_ts", F.struct("reviewed_ts", "review_id")).alias("label_ts")))


def review_features(labels: DataFrame, encounters: DataFrame, registry: DataFrame,
                    abbreviations: Column) -> DataFrame:
    """Similarity features of each reviewed (encounter, candidate) pair.

    The encounter is the record's current delivery; every registry row of the candidate
    NPI is compared and the best value of each feature is kept.
    """
    cur = current_encounters(encounters, "treating_provider_name", "treating_specialty",
                             "encounter_location_name", "encounter_location_address")
    e = labels.join(cur, "record_id", "left").select(
        "record_id", "candidate_npi",
        surname("treating_provider_name").alias("e_surname"),
        first_initial("treating_provider_name").alias("e_initial"),
        word_set("encounter_location_name").alias("e_words"),
        F.upper(F.btrim("treating_specialty")).alias("e_specialty"),
        _std_site("encounter_location_address", abbreviations).alias("e_site"),
        F.upper(F.btrim("encounter_location_address.city")).alias("e_city"),
        F.substring(F.btrim("encounter_location_address.postal_code"), 1, 5).alias("e_postal"))
    r = registry.select(
        F.col("npi").alias("candidate_npi"),
        surname("provider_name").alias("r_surname"),
        first_initial("provider_name").alias("r_initial"),
        word_set("practice_name").alias("r_words"),
        F.upper(F.btrim("primary_specialty")).alias("r_specialty"),
        _std_site("practice_address", abbreviations).alias("r_site"),
        F.upper(F.btrim("practice_address.city")).alias("r_city"),
        F.substring(F.btrim("practice_address.postal_code"), 1, 5).alias("r_postal"))

    def flag(cond: Column) -> Column:
        return F.coalesce(cond.cast("double"), F.lit(0.0))

    feats = e.join(r, "candidate_npi", "left").select(
        "record_id", "candidate_npi",
        flag(F.col("e_surname") == F.col("r_surname")).alias("f_surname_exact"),
        flag(F.levenshtein("e_surname", "r_surname") <= 2).alias("f_surname_close"),
        flag(F.col("e_initial") == F.col("r_initial")).alias("f_initial"),
        flag((F.col("e_site") == F.col("r_site")) & (F.col("e_site") != EMPTY_SITE_ID)).alias("f_same_site"),
        flag(F.col("e_city") == F.col("r_city")).alias("f_same_city"),
        flag(F.col("e_postal") == F.col("r_postal")).alias("f_same_postal"),
        F.coalesce(jaccard(F.col("e_words"), F.col("r_words")), F.lit(0.0)).alias("f_location_words"),
        flag(F.col("e_specialty") == F.col("r_specialty")).alias("f_specialty"))
    return feats.groupBy("record_id", "candidate_npi").agg(*[F.max(f).alias(f) for f in FEATURES])


def train_match_model(features: DataFrame, labels: DataFrame, cutoff, model_path: str):
    """Fit a logistic regression on labels reviewed before ``cutoff`` and save it."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = (features.join(labels, ["record_id", "candidate_npi"])
             .where((F.col("label_ts") < F.lit(cutoff).cast("timestamp"))
                    & F.col("label").isin("match", "no_match"))
             .withColumn("y", (F.col("label") == "match").cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100)])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    return model


def score_candidates(model, features: DataFrame) -> DataFrame:
    """Probability of 'match' for each (record, candidate) from a fitted pipeline."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features)
    return scored.select("record_id", "candidate_npi",
                         vector_to_array("probability")[1].alias("score"))




def load_match_model(model_path: str):
    """A saved review model, ready to score new candidates with :func:`score_candidates`."""
    from pyspark.ml import PipelineModel
    return PipelineModel.load(model_path)
