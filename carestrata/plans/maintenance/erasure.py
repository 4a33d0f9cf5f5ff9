"""Erase patients from silver and gold on request, including all linked ids, and exclude them from later loads.

The ids are appended to a persistent suppression list before any table changes. Erasures and loads both apply the full
list, so the next erasure completes an interrupted one, and reloading the same deliveries doesn't restore erased
patients. Bronze isn't modified.

Only folders that contain an erased row are rewritten. Replaced folders written by the current run are then deleted.
The library never deletes data written by an earlier run: :meth:`ErasableTables.leftovers` lists those folders, and the
erasure is complete once their owner has removed them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carestrata.filesystem import FileSystem
from carestrata.functions.dates import utc_date
from carestrata.operators.columns import union_by_name
from carestrata.operators.joins import KeyFilter, skew_safe_join
from carestrata.plans.gold.patient_claims import claim_details
from carestrata.plans.identity.patients import link_clusters
from carestrata.plans.silver.claims import claims_current, claims_standardize
from carestrata.plans.silver.clinical import current_encounters, materialize_resources
from carestrata.plans.silver.patients import latest_patients_with_id, latest_patients
from carestrata.session import side_by_side
from carestrata.sinks.tables import YEAR_MONTH, frequent_rewrite_settings
from carestrata.sinks.versioned import MERGE_ORDER, MergedLayer, VersionedTable
from carestrata.sources.fhir import ENCOUNTER_FIELDS, PATIENT_FIELDS, patient_versions
from carestrata.sources.literals import create_literal_df
from carestrata.sources.tables import load_table
from carestrata.workspace import materialize_with_metric, scratch_scope

# Fields required to build the tables and the patient id links, by resource type.
RESOURCE_FIELDS = {"Patient": (*PATIENT_FIELDS, "link"), "Encounter": ENCOUNTER_FIELDS}

_KEY = ["patient_id"]
_REPORT_SCHEMA = "table_name string, year int, month int, rows_before bigint, rows_erased bigint, rows_after bigint"


def with_linked_ids(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return every non-null requested ``patient_id``, even if unknown, plus all ids that share its ``master_id``."""
    requested_ids = requests.select(_KEY).dropna().distinct()
    master_ids = (
        clusters.join(requested_ids, _KEY, "left_semi").select("master_id").distinct()
    )
    return requested_ids.union(
        skew_safe_join(clusters, master_ids, ["master_id"], "left_semi").select(_KEY)
    ).distinct()


class ErasableTables:
    """Manage erasure for silver ``patients``, ``encounters`` and ``claims``, and gold ``patient_claims``.

    Erased patients are tracked in the ``erased_ids`` suppression list.
    """

    def __init__(self, silver: MergedLayer, gold: MergedLayer):
        self._spark = silver.spark
        self._erased = silver.merged_table("erased_ids")
        self.tables = {
            name: silver.merged_table(name, YEAR_MONTH)
            for name in ("patients", "encounters", "claims")
        }
        self.tables["patient_claims"] = gold.merged_table("patient_claims")

    def erased_ids(self) -> DataFrame:
        return self._erased.read_or_empty("patient_id string")

    def load(
        self, resources: DataFrame, all_claims: DataFrame, current_claims: DataFrame
    ) -> None:
        """Overwrite the four tables, excluding all erased patients.

        The filter runs after deduplication, so an older version of a record that references a different patient
        never replaces an erased one.
        """
        if any(
            table.exists and MERGE_ORDER in table.schema.names
            for table in self.tables.values()
        ):
            raise ValueError(
                "The daily run keeps this layer; it would bring erased people back"
            )
        versions = patient_versions(resources)
        table_dfs = {
            "patients": latest_patients(versions),
            "encounters": current_encounters(resources),
            "claims": all_claims,
            "patient_claims": claim_details(
                current_claims, latest_patients_with_id(versions)
            ),
        }
        erasure_filter = KeyFilter(self.erased_ids())
        writes = [
            partial(self.tables[name].overwrite, erasure_filter.unlisted(df))
            for name, df in table_dfs.items()
        ]
        with frequent_rewrite_settings(self._spark):
            side_by_side(self._spark, writes)

    def erase(self, requests: DataFrame, clusters: DataFrame) -> DataFrame:
        """Delete the requested patients' rows and return before and after row counts per table and month.

        Earlier requests are resolved against ``clusters`` again, so newly linked ids are erased as well.
        """
        with scratch_scope(self._spark):
            all_requests = requests.select(col("patient_id").cast("string")).union(
                self.erased_ids()
            )
            ids = skew_safe_join(
                with_linked_ids(all_requests, clusters),
                self.erased_ids(),
                _KEY,
                "left_anti",
            )
            new_ids, new_id_count = materialize_with_metric(
                ids, "ids-to-erase", count("*")
            )
            if new_id_count:
                self._erased.append(new_ids)
        id_filter = KeyFilter(self.erased_ids())
        with frequent_rewrite_settings(self._spark):
            reports = side_by_side(
                self._spark,
                [partial(self._erase_from, name, id_filter) for name in self.tables],
            )
        return union_by_name(reports)

    def leftovers(self) -> list[str]:
        """List unreferenced folders from earlier runs that still contain erased rows.

        Temporary folders from interrupted writes are included, since they may contain erased rows too.
        """
        leftover_paths = []
        erasure_filter = KeyFilter(self.erased_ids())
        for table in self.tables.values():
            unused_folders = [
                path.removeprefix(f"{table.path}/") for path in table.unused_folders()
            ]
            leftover_paths += [
                f"{table.path}/{name}"
                for name in self._holders(table, unused_folders, erasure_filter)
            ]
            leftover_paths += FileSystem(self._spark).glob(f"{table.path}/_temporary")
        return leftover_paths

    def _holders(
        self, table: VersionedTable, folders: Sequence[str], erasure_filter: KeyFilter
    ) -> list[str]:
        """Return the subset of ``folders`` that contain an erased row. Only the id column is scanned."""
        if not folders:
            return []
        ids = table.read(folders).select(*_KEY, table.folder_of_row().alias("folder"))
        affected_folders = erasure_filter.listed(ids).select("folder").distinct()
        return sorted(row.folder for row in affected_folders.collect())

    def _erase_from(self, name: str, erasure_filter: KeyFilter) -> DataFrame:
        table = self.tables[name]
        counts_before = counts_after = _count_rows_by_month(table)
        if folders := self._holders(table, table.version.folders, erasure_filter):
            # Retained rows are read already clustered by month, so recluster only if the filter shuffles them.
            table.replace(
                folders,
                erasure_filter.unlisted(table.read(folders)),
                cluster=erasure_filter.shuffles,
            )
            counts_after = _count_rows_by_month(table)
        table.remove_own_replaced()
        counts = [
            (month, before, counts_after.get(month, 0))
            for month, before in counts_before.items()
        ]
        report_rows = [
            (name, *month, before, before - after, after)
            for month, before, after in counts
        ]
        return create_literal_df(self._spark, report_rows, _REPORT_SCHEMA)


def _count_rows_by_month(
    table: VersionedTable,
) -> dict[tuple[int | None, int | None], int]:
    """Collect one row count per (year, month) partition. An unpartitioned table uses the key ``(None, None)``."""
    group_columns = table.partition_by or [
        lit(None).cast("int").alias(name) for name in YEAR_MONTH
    ]
    return {
        (row.year, row.month): row["count"]
        for row in table.read().groupBy(*group_columns).count().collect()
    }


def last_loaded_patients(stored: DataFrame) -> DataFrame:
    """Return the ``patient_id`` of each row ingested on the latest UTC load date."""
    load_date = utc_date("ingestion_timestamp")
    return stored.filter(
        load_date == lit(stored.agg(F.max(load_date)).first()[0])
    ).select(_KEY)


def patient_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the patients in the latest stored load and report the rows deleted from each of four tables, by month."""
    tables = ErasableTables(
        MergedLayer.scratch(spark, "silver"), MergedLayer.scratch(spark, "gold")
    )
    with scratch_scope(spark):
        resources = materialize_resources(spark, data_dir, **RESOURCE_FIELDS)
        tables.load(
            resources,
            claims_standardize(spark, data_dir),
            claims_current(spark, data_dir),
        )
        requests = last_loaded_patients(load_table(spark, data_dir, "stored_patients"))
        return tables.erase(requests, link_clusters(resources))
