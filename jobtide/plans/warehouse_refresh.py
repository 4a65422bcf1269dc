"""Incrementally refresh a stored warehouse from changed ads.

Only the changed ads are parsed and replaced in the staging, bridge and fact tables. Counts are
updated with deltas: each ad's previous contribution is subtracted and its new one is added.
Employer names cannot be maintained with deltas, so affected employers are recomputed from their
staged ads, and name changes are propagated to their other fact rows.

Ad-level tables use shuffle joins. Their files are small enough for Spark to auto-broadcast them,
which would send their rows through the driver at every step.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobtide.functions.expressions import first_match, aliased_columns
from jobtide.operators import constraints, demand, dimensions, marts
from jobtide.operators.changes import KeySet, get_changed_ad_ids
from jobtide.operators.joins import lookup
from jobtide.operators.skills import extract_skills
from jobtide.plans import batches
from jobtide.plans.backlog import Backlog
from jobtide.plans.warehouse import (
    FACT_TABLE,
    SKILL_MONTHS,
    STAGED_TABLE,
    WAREHOUSE_CHECKS,
    check_warehouse,
    build_labelled_ads,
    write_warehouse,
)
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Snapshot, TableStore, Transaction, without_payload
from jobtide.sources.tables import (
    CURRENT_ADS,
    FEED_EVENTS,
    SKILL_CATALOG,
    STATE_REQUESTS,
)

_AD_KEY = "source_job_id"


def refresh_warehouse_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = 3,
) -> DataFrame:
    """Apply state requests in batches, refresh the warehouse after each, and return its facts.

    Each fact row includes the ad's change type relative to ``data_dir``, and the open ad counts for
    its employer and role family from the stored dimension and mart.
    """
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    if FACT_TABLE not in store.snapshot().table_names:
        with store.transaction() as tables:
            write_warehouse(
                tables,
                tables.read(CURRENT_ADS.name),
                SKILL_CATALOG.read(spark, data_dir),
            )
    requests = Backlog.of_table(
        store.snapshot(), STATE_REQUESTS, data_dir, batches.REQUESTS
    )
    for batch_filter, end_offset in requests.batches(batch_count):
        with store.transaction() as tables:
            batches.store_requests(tables, requests.read().where(batch_filter))
            requests.mark_taken(tables, end_offset)
        refresh_warehouse(store)
    return _enrich_facts(store.snapshot(), CURRENT_ADS.read(spark, data_dir))


def refresh_warehouse(
    store: TableStore, current_ads: DataFrame | None = None, strict: bool = False
) -> int:
    """Refresh the warehouse to match a full rebuild from ``current_ads`` (default: the stored ads).

    Returns the number of ads inserted, updated or deleted. The refresh is atomic, so a failure
    leaves the tables unchanged and is safe to retry. With ``strict``, a failed check aborts it.
    The stored skill catalogue is reused; changing the catalogue requires a rebuild.
    """
    with store.transaction() as tables:
        changed_count = update_warehouse(tables, current_ads)
        if strict:
            constraints.require_passed(tables.read(WAREHOUSE_CHECKS))
    return changed_count


def update_warehouse(tables: Transaction, current_ads: DataFrame | None = None) -> int:
    """Refresh the warehouse like :func:`refresh_warehouse`, within an existing transaction."""
    with scratch_folder(tables.spark, "refresh") as scratch:
        read_current = (
            partial(tables.read, CURRENT_ADS.name)
            if current_ads is None
            else current_ads.transform
        )
        changed_keys = KeySet(
            get_changed_ad_ids(
                read_current(without_payload), tables.read(STAGED_TABLE)
            ),
            scratch,
        )
        if changed_keys.count:
            changed_ads = (
                _read_current_rows(tables, changed_keys)
                if current_ads is None
                else changed_keys.only(current_ads)
            )
            _propagate_changes(
                tables, changed_keys, build_labelled_ads(changed_ads), scratch
            )
            tables.replace(WAREHOUSE_CHECKS, check_warehouse(tables))
    return changed_keys.count


def needs_rebuild(tables: Snapshot, catalog: DataFrame) -> bool:
    """Return whether the warehouse is missing or its skill catalogue or staging columns differ."""
    if FACT_TABLE not in tables.table_names:
        return True
    if (
        tables.read(STAGED_TABLE).columns
        != build_labelled_ads(tables.read(CURRENT_ADS.name)).columns
    ):
        return True
    stored_catalog = tables.read("dim_skills")
    return (
        not stored_catalog.exceptAll(catalog)
        .union(catalog.exceptAll(stored_catalog))
        .isEmpty()
    )


def _read_current_rows(tables: Snapshot, ads: KeySet) -> DataFrame:
    """Read the stored rows for ``ads``, skipping the base files if all of them were upserted."""
    upserted = tables.upserted(CURRENT_ADS.name)
    if ads.rows.join(upserted.hint("merge"), _AD_KEY, "left_anti").count():
        return tables.read(CURRENT_ADS.name, ads.only)
    return ads.only(upserted)


def _propagate_changes(
    tables: Transaction, ads: KeySet, labelled_ads: DataFrame, scratch: Folder
) -> None:
    def run_in_parallel(*actions: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(tables.spark, *actions)

    stored_ads, old_facts = (
        tables.read(name, ads.only) for name in (STAGED_TABLE, FACT_TABLE)
    )
    old_ads, old_facts, new_ads = run_in_parallel(
        partial(materialize, stored_ads.drop("description"), scratch),
        partial(materialize, old_facts, scratch),
        partial(_replace_and_compact, tables, ads, STAGED_TABLE, labelled_ads),
    )

    def compute_updated_counts(
        name: str,
        aggregate: Callable,
        count_columns: Sequence[str],
        *old_and_new: DataFrame
    ) -> DataFrame:
        return _apply_count_deltas(
            tables.read(name),
            *map(aggregate, old_and_new or (old_ads, new_ads)),
            count_columns,
        )

    locations = compute_updated_counts(
        "dim_locations", dimensions.dim_locations, ["ad_count", "open_ad_count"]
    )
    summary = compute_updated_counts(
        "mart_role_location_summary", marts.role_location_summary, ["ad_count"]
    )
    catalog = tables.read("dim_skills")
    skills, (employers, renamed_employers), *_ = run_in_parallel(
        lambda: _replace_and_compact(
            tables, ads, "ad_skills", extract_skills(new_ads, catalog)
        ),
        partial(
            _refresh_employers,
            tables,
            old_ads.unionByName(new_ads.drop("description")),
            scratch,
        ),
        partial(
            _replace_and_compact,
            tables,
            ads,
            "ad_locations",
            dimensions.ad_locations(new_ads),
        ),
        partial(
            ads.replace, tables, "ad_occupations", dimensions.ad_occupations(new_ads)
        ),
        partial(tables.replace, "dim_locations", locations.where("ad_count > 0")),
        partial(
            tables.replace,
            "mart_role_location_summary",
            summary.where("ad_count > 0 OR grain = 'total'"),
        ),
    )

    new_facts = materialize(marts.fact_job_ads(new_ads, employers, skills), scratch)
    monthly_counts = compute_updated_counts(
        SKILL_MONTHS, demand.skill_month_counts, ["ad_count"], old_facts, new_facts
    )
    language_counts = compute_updated_counts(
        "mart_language_accessibility",
        demand.language_counts,
        ["ad_count", "english_count"],
        old_facts,
        new_facts,
    )

    def refresh_skill_demand() -> DataFrame:
        counts = tables.replace(SKILL_MONTHS, monthly_counts.where("ad_count > 0"))
        return tables.replace("mart_skill_demand", demand.compute_skill_trends(counts))

    run_in_parallel(
        partial(_refresh_facts, tables, ads, new_facts, renamed_employers, scratch),
        refresh_skill_demand,
        partial(
            tables.replace,
            "mart_language_accessibility",
            demand.with_english_share(language_counts.where("ad_count > 0")),
        ),
    )


def _replace_and_compact(
    tables: Transaction, keys: KeySet, name: str, rows: DataFrame
) -> DataFrame:
    """Run :meth:`KeySet.replace` and compact if needed, as later steps and checks re-read the table."""
    written_rows = keys.replace(tables, name, rows)
    tables.settle(name)
    return written_rows


def _apply_count_deltas(
    stored: DataFrame,
    old_counts: DataFrame,
    new_counts: DataFrame,
    counts: Sequence[str],
) -> DataFrame:
    """Compute ``stored - old_counts + new_counts``, grouped by the columns not in ``counts``."""
    negated_counts = old_counts.withColumns({name: -col(name) for name in counts})
    return (
        stored.select(*new_counts.columns)
        .union(negated_counts)
        .union(new_counts)
        .groupBy(*new_counts.drop(*counts).columns)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def _refresh_employers(
    tables: Transaction, versions: DataFrame, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Recompute the ads' old and new employers, and return their rows and the renamed subset."""
    keys = KeySet(
        versions.select(*aliased_columns(employer_key=dimensions.EMPLOYER_KEY)), scratch
    )
    old_names = tables.read("dim_employers", keys.only).selectExpr(
        "employer_key", "employer_name AS was"
    )
    employer_ads = keys.only(
        tables.read(STAGED_TABLE).select(
            "*", *aliased_columns(employer_key=dimensions.EMPLOYER_KEY)
        )
    )
    employers = _replace_and_compact(
        tables,
        keys,
        "dim_employers",
        dimensions.dim_employers(employer_ads.drop("employer_key")),
    )
    joined = employers.join(old_names.hint("merge"), "employer_key")
    renamed_employers = joined.where("NOT employer_name <=> was")
    return employers, renamed_employers.selectExpr(
        "employer_key", "employer_name AS employer"
    )


def _refresh_facts(
    tables: Transaction,
    ads: KeySet,
    facts: DataFrame,
    renamed: DataFrame,
    scratch: Folder,
) -> DataFrame:
    """Replace the rows for changed ads and renamed employers in the fact and flattened tables."""
    renamed_facts = lookup(
        tables.read(FACT_TABLE).drop("employer"), renamed, "employer_key"
    )
    renamed_facts = renamed_facts.join(ads.rows.hint("merge"), _AD_KEY, "left_anti")
    updated_facts = _replace_and_compact(
        tables, ads, FACT_TABLE, facts.unionByName(renamed_facts)
    )

    # The flattened table numbers ads within each ID hash block, so recompute whole blocks.
    block_columns = aliased_columns(id_block=marts.JOB_ID_BLOCK)
    block_keys = KeySet(
        updated_facts.select(_AD_KEY).union(ads.rows).select(*block_columns), scratch
    )
    block_facts = block_keys.only(tables.read(FACT_TABLE).select("*", *block_columns))
    return ads.replace(tables, "job_ads", marts.flatten_job_ads(block_facts))


def _enrich_facts(tables: Snapshot, baseline_ads: DataFrame) -> DataFrame:
    latest_events = tables.read(STAGED_TABLE).select(_AD_KEY, "latest_event_id")
    employer_counts = tables.read("dim_employers").selectExpr(
        "employer_key", "open_ad_count"
    )
    family_counts = tables.read("mart_role_location_summary").where("grain = 'family'")
    change_conditions = {
        "created": "given_event IS NULL",
        "updated": "given_event != latest_event_id",
    }
    facts = tables.read(FACT_TABLE).drop("label_source")
    return (
        lookup(facts, employer_counts, "employer_key", "left")
        .transform(
            lookup,
            family_counts.select("role_family", "ad_count"),
            "role_family",
            "left",
        )
        .join(latest_events.hint("merge"), _AD_KEY)
        .join(
            baseline_ads.selectExpr(_AD_KEY, "latest_event_id AS given_event").hint(
                "merge"
            ),
            _AD_KEY,
            "left",
        )
        .select(
            *facts.columns,
            *aliased_columns(
                change_kind=first_match(change_conditions, otherwise="'unchanged'"),
                employer_open_ads="open_ad_count",
                family_open_ads="coalesce(ad_count, 0)",
            ),
        )
    )
