"""Matching jobs: name parsing, EM weights and the review model."""

import math

from pyspark.sql import functions as F

from provmesh import queries as Q
from provmesh.operators import matching as M
from provmesh.operators.standardize import abbreviation_map
from provmesh.sources import tables as T


def _auc(counts):
    """Exact AUC from (score, is_match, weight) rows."""
    pos = sorted((s, w) for s, t, w in counts if t)
    neg = sorted((s, w) for s, t, w in counts if not t)
    total_neg = sum(w for _, w in neg)
    total = 0.0
    for s, w in pos:
        below = sum(nw for ns, nw in neg if ns < s)
        ties = sum(nw for ns, nw in neg if ns == s)
        total += w * (below + 0.5 * ties)
    return total / (sum(w for _, w in pos) * total_neg)


def test_em_weights_separate_known_matches(spark, sf_mid):
    """Held-out check: pairs whose encounter carries a valid NPI have a known answer."""
    abbr = abbreviation_map(T.street_words(spark, sf_mid))
    vectors = M.comparison_vectors(M.encounter_profiles(T.encounters(spark, sf_mid), abbr),
                                   M.registry_listings(T.registry(spark, sf_mid), abbr))
    weights = M.em_weights(vectors)
    by_field = {r["field"] for r in weights.collect()}
    assert {"surname", "first_initial", "match_prior"} <= by_field
    scored = M.score_pairs(vectors.where(F.col("e_npi").isNotNull()), weights)
    counts = (scored.groupBy("match_weight", (F.col("e_npi") == F.col("r_npi")).alias("t"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    assert _auc([(r[0], r[1], r[2]) for r in counts]) >= 0.9


def test_address_weights_separate_known_matches(spark, sf_mid):
    abbr = abbreviation_map(T.street_words(spark, sf_mid))
    vectors = M.address_vectors(T.encounters(spark, sf_mid), T.registry(spark, sf_mid), abbr)
    weights = M.em_weights(vectors, M.ADDRESS_COMPARISONS)
    by_level = {(r["field"], r["level"]): r["match_weight"] for r in weights.collect()}
    assert by_level["address_line", "2"] > 0 > by_level["address_line", "0"]
    scored = M.score_pairs(vectors.where(F.col("e_npi").isNotNull()), weights)
    counts = (scored.groupBy("match_weight", (F.col("e_npi") == F.col("r_npi")).alias("t"))
              .agg(F.sum("rows").alias("n")).collect())
    assert _auc([(r[0], r[1], r[2]) for r in counts]) >= 0.9
    assert M.em_weights(vectors.limit(0), M.ADDRESS_COMPARISONS).count() == 0


def test_review_model_quality_and_determinism(spark, data_root):
    sf = f"{data_root}/sf0.1"
    first = Q.match_scoring_model(spark, sf)
    reviews = spark.read.parquet(f"{sf}/match_reviews.parquet")
    latest = M.latest_reviews(reviews)
    test = (first.join(latest.select("record_id", "candidate_npi", "label_ts"),
                       ["record_id", "candidate_npi"])
            .where((F.col("label_ts") >= F.lit("2024-10-01 00:00:00").cast("timestamp"))
                   & F.col("label").isin("match", "no_match")))
    rows = [(r["score"], r["label"] == "match", 1) for r in test.collect()]
    assert _auc(rows) >= 0.8
    assert all(0.0 <= s <= 1.0 for s, _, _ in rows)
    second = {(r[0], r[1]): r[2] for r in Q.match_scoring_model(spark, sf).collect()}
    assert all(math.isclose(second[(r[0], r[1])], r[2], abs_tol=1e-9) for r in first.collect())
    assert first.count() == reviews.select("record_id", "candidate_npi").distinct().count()


def test_saved_model_scores_new_candidates(spark, sf_mid):
    import tempfile
    abbr = abbreviation_map(T.street_words(spark, sf_mid))
    labels = M.latest_reviews(T.match_reviews(spark, sf_mid))
    feats = M.review_features(labels, T.encounters(spark, sf_mid), T.registry(spark, sf_mid), abbr)
    path = tempfile.mkdtemp(prefix="provmesh-model-") + "/model"
    fitted = M.train_match_model(feats, labels, Q.REVIEW_CUTOFF, path)
    again = M.load_match_model(path)
    a = {(r[0], r[1]): r[2] for r in M.score_candidates(fitted, feats).collect()}
    b = {(r[0], r[1]): r[2] for r in M.score_candidates(again, feats).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-12) for k in a)
