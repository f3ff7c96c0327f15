"""Release views of the master list: core export, extended export, change sidecar, status listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refcurate import checklist
from refcurate.functions.values import decode
from refcurate.operators.flags import derive_row_flags
from refcurate.operators.lookup import lookup_values
from refcurate.operators.ordering import list_order, with_position


def _with_status(taxa: DataFrame, lut: DataFrame, out: str = "aust_rli_status_desc") -> DataFrame:
    """Add the risk category of ``aust_rli`` from the lookup (NULL for NULL or unknown codes)."""
    side = lookup_values(lut, "id", "category").withColumnsRenamed({"id": "_lut_id", "category": out})
    return taxa.join(side, F.col("aust_rli") == F.col("_lut_id"), "left").drop("_lut_id")


def core_columns(df: DataFrame) -> list:
    """The 20 release columns: ``t_order`` as ``order``, coastal code as its label."""
    cols = []
    for name in checklist.CORE_EXPORT_COLUMNS:
        if name == "order":
            cols.append(F.col("t_order").alias("order"))
        elif name == "is_coastal":
            cols.append(decode("is_coastal", checklist.COASTAL_LABELS).alias("is_coastal"))
        else:
            cols.append(F.col(name))
    return cols


def core_export(taxa: DataFrame, lut: DataFrame, position: bool = True) -> DataFrame:
    """The release's core table: one row per taxon, 20 columns, ``pos`` = rank in list order."""
    out = _with_status(taxa, lut).select(*core_columns(taxa))
    return with_position(out, list_order()) if position else out


def extended_export(taxa: DataFrame, lut: DataFrame) -> DataFrame:
    """Core export plus change code and note, the three derived flags and the reference."""
    flagged = derive_row_flags(_with_status(taxa, lut))
    out = flagged.select(
        *core_columns(taxa),
        "alist_change",
        "alist_change_note",
        "is_core",
        "ssp_required",
        "rli_required",
        "reference",
    )
    return with_position(out, list_order())


def change_label(col: str = "alist_change"):
    """The change assessment's label: Implementable, Partially implementable, Not implementable."""
    return decode(col, checklist.CHANGE_LABELS)


def change_sidecar(taxa: DataFrame) -> DataFrame:
    """Taxa with a change assessment: label and note, numbered in list order."""
    rows = taxa.filter(F.col("alist_change").isNotNull()).select(
        "taxon_id",
        "taxon_sort",
        change_label().alias("alist_change"),
        "alist_change_note",
    )
    return with_position(rows, list_order()).drop("taxon_sort")


def status_listing(taxa: DataFrame, lut: DataFrame) -> DataFrame:
    """Assessed taxa with their current risk category; taxa without a known category drop out."""
    side = lookup_values(lut, "id", "category").withColumnRenamed("id", "_lut_id")
    return (
        taxa.filter(F.col("alist_change").isNotNull())
        .join(side, F.col("aust_rli") == F.col("_lut_id"), "inner")
        .select(
            "taxon_id",
            "taxon_sort",
            "taxon_name",
            "taxon_scientific_name",
            change_label().alias("alist_change"),
            "alist_change_note",
            "aust_rli",
            "category",
        )
    )
