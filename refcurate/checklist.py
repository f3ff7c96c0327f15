"""The checklist preset: the master list's schema, labels and rule parameters.

Generic operators take column names and value lists as arguments; this module
holds the values used for the bird checklist so that jobs can share them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Master list columns, in table order, with their Spark types.
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("taxon_id", T.StringType(), False),
        T.StructField("taxon_sort", T.LongType()),
        T.StructField("is_ultrataxon", T.ShortType()),
        T.StructField("taxon_level", T.StringType()),
        T.StructField("sp_id", T.LongType()),
        T.StructField("taxon_name", T.StringType()),
        T.StructField("taxon_scientific_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("family_scientific_name", T.StringType()),
        T.StructField("t_order", T.StringType()),
        T.StructField("avibase_id", T.StringType()),
        T.StructField("bird_group", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("is_coastal", T.ShortType()),
        T.StructField("aust_rli_1990", T.ShortType()),
        T.StructField("aust_rli_2000", T.ShortType()),
        T.StructField("aust_rli_2010", T.ShortType()),
        T.StructField("aust_rli", T.ShortType()),
        T.StructField("alist_change", T.DecimalType(3, 1)),
        T.StructField("alist_change_note", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("supplementary", T.ShortType()),
        T.StructField("change_class", T.StringType()),
        T.StructField("change_class_avilist", T.StringType()),
        T.StructField("change_class_notes", T.StringType()),
    ]
)

KEY = "taxon_id"
SORT = "taxon_sort"

# Coastal range codes and their labels.
COASTAL_LABELS = {1: "Obligate", 2: "Facultative"}

# Change assessment codes (numeric(3,1)) and their labels.
CHANGE_LABELS = {
    Decimal("1"): "Implementable",
    Decimal("0.5"): "Partially implementable",
    Decimal("0"): "Not implementable",
}

# Allowed values of the two domain-checked columns.
COASTAL_DOMAIN = [1, 2]
CHANGE_DOMAIN = [Decimal("0"), Decimal("0.5"), Decimal("1")]

# Population values counted by the per-level summaries (matched exactly).
LISTED_POPULATIONS = [
    "Non-breeding",
    "Extinct, endemic",
    "Extinct, Endemic",
    "Extinct (Australia only)",
    "Endemic (breeding only)",
    "Endemic",
    "Australian",
]

# Substrings that take a taxon out of the user guide's extant core subset.
NON_EXTANT_MARKERS = ["Extinct", "Failed introduction", "Vagrant"]

# The sixteen nullable columns measured by the completeness check.
COMPLETENESS_COLUMNS = [
    "sp_id",
    "taxon_level",
    "taxon_scientific_name",
    "family_name",
    "family_scientific_name",
    "t_order",
    "avibase_id",
    "bird_group",
    "population",
    "is_coastal",
    "aust_rli_1990",
    "aust_rli_2000",
    "aust_rli_2010",
    "aust_rli",
    "alist_change",
    "alist_change_note",
]

STATUS_COLUMNS = ["aust_rli_1990", "aust_rli_2000", "aust_rli_2010", "aust_rli"]

# Columns of the release's core export, in file order (t_order is exported as "order").
CORE_EXPORT_COLUMNS = [
    "taxon_sort",
    "is_ultrataxon",
    "taxon_level",
    "sp_id",
    "taxon_id",
    "taxon_name",
    "taxon_scientific_name",
    "family_name",
    "family_scientific_name",
    "order",
    "avibase_id",
    "notes",
    "bird_group",
    "population",
    "is_coastal",
    "aust_rli_1990",
    "aust_rli_2000",
    "aust_rli_2010",
    "aust_rli",
    "aust_rli_status_desc",
]

# Reserved species-id range for automatically allocated ids.
SP_ID_RANGE = (5001, 7999)

# Lookup list names in code_lists.
CLASS_LIST = "change_class"
SENSITIVITY_LISTS = {"a": "sensitivity_a", "b": "sensitivity_b"}

# Fields of an add request that are integers; the order is the order errors are reported in.
REQUEST_INT_FIELDS = [
    "taxon_sort_target",
    "is_ultrataxon",
    "sp_id",
    "aust_rli_1990",
    "aust_rli_2000",
    "aust_rli_2010",
    "aust_rli",
    "supplementary",
]

# Friendly request headers and the master column each one fills.
REQUEST_HEADER_ALIASES = {"order": "t_order", "bird_sub_group": "bird_group"}

# Text fields of an add request, in output order after the integer fields are placed.
REQUEST_COLUMNS = [
    "taxon_sort_target",
    "is_ultrataxon",
    "taxon_level",
    "sp_id",
    "taxon_id",
    "taxon_name",
    "taxon_scientific_name",
    "family_name",
    "family_scientific_name",
    "t_order",
    "population",
    "aust_rli_1990",
    "aust_rli_2000",
    "aust_rli_2010",
    "aust_rli",
    "bird_group",
    "supplementary",
    "avibase_id",
    "reference",
]
