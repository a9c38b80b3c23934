"""The published provider-site view, kept current batch by batch.

The store keeps four kinds of rows. A *provider* and a *site* hold what encounters say about them, with
its place in the observation order, and the values that the view shows. An *event* is a provider's newest
registry record. A *link* is a row of the view. A batch adds the providers and sites for which it has
something new, its events, and the links that are new or show a value that changed. All are stored
together, and a batch that a stop cut short is applied again.
"""

from __future__ import annotations

import math
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmesh.functions.address import display_field, site_id_of_struct
from provmesh.functions.time import utc_date
from provmesh.operators.history import current_registry, latest_events, registry_events
from provmesh.operators.publish import VIEW_COLUMNS
from provmesh.plans.incremental import BatchTable, batch_sizes, in_groups
from provmesh.session import reliable_checkpoint
from provmesh.sources.observations import ENCOUNTER_LABEL

LINK = ["provider_npi", "practice_site_id"]
PROVIDER_VALUES = ["canonical_provider_name", "primary_specialty"]
ADDRESS_VALUES = {"practice_line1": "line1", "practice_line2": "line2", "practice_city": "city",
                  "practice_state": "state", "practice_postal": "postal_code"}
SITE_VALUES = ["canonical_practice_name", *ADDRESS_VALUES]
CATCH_UP_PARTS = 2  # most parts in which waiting batches are merged


def _stored_type(key: str, values: list[str]) -> str:
    claims = ", ".join(f"{v}: struct<record_id: bigint, received_ts: timestamp, value: string, fresh: boolean>"
                       for v in values)
    shown = ", ".join(f"{v}: string" for v in values)
    return f"struct<{key}: string, claims: struct<{claims}>, shown: struct<{shown}>, merged_in: int>"


def _store(table: BatchTable, events: DataFrame) -> DataFrame:
    """All stored rows; none before the first batch."""
    store = table.read()
    if store is not None:
        return store
    link = ", ".join(f"{c}: string" for c in [*LINK, *PROVIDER_VALUES, *SITE_VALUES])
    return table.spark.createDataFrame([], (
        f"provider {_stored_type('provider_npi', PROVIDER_VALUES)}, site {_stored_type('practice_site_id', SITE_VALUES)}, "
        f"event {events.schema.simpleString()}, link struct<{link}, merged_in: int>"))


def _rows(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.struct(*df.columns).alias(kind))


def _stored(store: DataFrame, kind: str) -> DataFrame:
    return store.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def _values(name: str, specialty, site_name: str, address: str) -> dict:
    return {"canonical_provider_name": F.col(name), "primary_specialty": specialty, "canonical_practice_name": F.col(site_name),
            **{out: display_field(F.col(address).getField(f)) for out, f in ADDRESS_VALUES.items()}}


def _merged(stored: DataFrame, seen: DataFrame, listed: DataFrame, key: str, values: list[str]) -> DataFrame:
    """What the view shows of every provider or site after a batch, and the claims of those with something new.

    A claim is the first non-NULL value among encounters, fresh if the batch brought it. What the registry
    lists goes before it. The result is stored, as both the links and the next batch need it.
    """
    at = [F.col("record_id").cast("long").alias("record_id"), F.col("received_ts").cast("timestamp").alias("received_ts")]
    claims = F.struct(*[F.when(F.col(v).isNotNull(), F.struct(*at, F.col(v).alias("value"), F.lit(True).alias("fresh")))
                        .alias(v) for v in values])
    earlier = F.struct(*[F.col(f"claims.{v}").withField("fresh", F.lit(False)).alias(v) for v in values])
    known = (stored.withColumn("claims", earlier).unionByName(seen.where(F.col(key).isNotNull()).select(key, claims.alias("claims")), allowMissingColumns=True)
             .groupBy(key).agg(*[F.min(f"claims.{v}").alias(v) for v in values],
                               F.max_by("shown", "merged_in").alias("before")))
    shown = F.struct(*[F.coalesce(f"listed.{v}", f"{v}.value").alias(v) for v in values])
    changed = ~F.col("before").eqNullSafe(F.col("shown"))
    fresh = F.greatest(*[F.coalesce(f"claims.{v}.fresh", F.lit(False)) for v in values])
    return reliable_checkpoint(
        known.join(listed.select(key, F.struct(*values).alias("listed")), key, "left")
        .select(key, F.struct(*values).alias("claims"), shown.alias("shown"), "before")
        .select(key, "shown", changed.alias("changed"), F.when(changed | fresh, F.col("claims")).alias("claims")))


def apply_batch(table: BatchTable, batch: dict[str, int], encounters: DataFrame, events: DataFrame) -> None:
    """Merge some encounters and registry events, and renew the links that they change."""
    step, store, events = F.lit(table.step).alias("merged_in"), _store(table, events), latest_events(events)
    seen = encounters.select(
        F.col("treating_provider_npi").alias("provider_npi"), site_id_of_struct("encounter_location_address").alias("practice_site_id"),
        "record_id", "received_ts", *[v.alias(out) for out, v in _values(
            "treating_provider_name", F.lit(None).cast("string"), "encounter_location_name", "encounter_location_address").items()])
    registry = current_registry(latest_events(_stored(store, "event").unionByName(events))).select(
        F.col("npi").alias("provider_npi"), site_id_of_struct("practice_address").alias("practice_site_id"),
        *[v.alias(out) for out, v in _values(
            "provider_name", F.col("primary_specialty"), "practice_name", "practice_address").items()])
    first = [F.min(F.when(F.col(v).isNotNull(), F.struct("provider_npi", v)))[v].alias(v) for v in SITE_VALUES]
    providers = _merged(_stored(store, "provider"), seen, registry, "provider_npi", PROVIDER_VALUES)
    sites = _merged(_stored(store, "site"), seen, registry.groupBy("practice_site_id").agg(*first), "practice_site_id", SITE_VALUES)
    links = (_stored(store, "link").select(*LINK, F.lit(False).alias("new"))
             .union(seen.where("provider_npi IS NOT NULL").select(*LINK, F.lit(True)))
             .groupBy(*LINK).agg(F.min("new").alias("new")))
    view = (links.join(providers.select("provider_npi", F.col("shown").alias("provider"), F.col("changed").alias("renamed")), "provider_npi")
            .join(sites.select("practice_site_id", F.col("shown").alias("site"), "changed"), "practice_site_id")
            .where("new OR renamed OR changed").select(*LINK, "provider.*", "site.*", step))
    rows = _rows(events, "event").unionByName(_rows(view, "link"), True)
    for kind, entities in (("provider", providers), ("site", sites)):
        rows = rows.unionByName(_rows(entities.where("claims IS NOT NULL").drop("changed").select("*", step), kind), True)
    table.merge(rows, batch)


def current_view(table: BatchTable) -> DataFrame:
    """The view as of the last batch."""
    links = _stored(table.read(), "link")
    payload = F.struct(*[c for c in links.columns if c not in LINK])
    return (links.groupBy(*LINK).agg(F.max_by(payload, "merged_in").alias("row")).select(*LINK, "row.*")
            .withColumn("source_system", F.lit(ENCOUNTER_LABEL)).select(*VIEW_COLUMNS))


def refresh_gold(spark: SparkSession, registry: DataFrame, changes: DataFrame, encounters: DataFrame,
                 root: str) -> DataFrame:
    """The current view after merging what is new: the registry extract, then encounters by the quarter of
    their receipt together with registry changes by delivery. A batch with late rows is merged again.

    A regular run finds a batch or two. However many wait, they are merged in a few parts.
    """
    table = BatchTable(spark, root)
    quarter = F.trunc(utc_date("received_ts"), "quarter")
    for extract in in_groups(table.pending({"extract": registry.count()}), 1):
        apply_batch(table, extract, encounters.limit(0), registry_events(registry, changes.limit(0)))
    waiting = [table.pending(batch_sizes(encounters, quarter)), table.pending(batch_sizes(changes, F.col("batch_id")))]
    parts = [in_groups(batches, max(math.ceil(len(batches) / CATCH_UP_PARTS), 1)) for batches in waiting]
    for quarters, deliveries in zip_longest(*parts, fillvalue={}):
        since = F.col("received_ts") >= F.lit(f"{min(quarters, default='9999-01-01')}T00:00:00Z").cast("timestamp")  # reaches the scan
        arrived = encounters.where(since & quarter.cast("string").isin(list(quarters)))
        delivered = changes.where(F.col("batch_id").isin([int(name) for name in deliveries]))
        apply_batch(table, quarters | deliveries, arrived, registry_events(registry.limit(0), delivered))
    return current_view(table)
