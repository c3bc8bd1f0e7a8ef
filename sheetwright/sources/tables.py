"""Declared schemas and readers for the report-export tables and the shared tables.

Every job reads its inputs with an explicit schema, so a change in a file's
physical schema fails loudly instead of being inferred differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "report_catalog": (
        "report_code string, report_name string, source_table string, "
        "pack_position int, owner_team string, retired_on date"
    ),
    "export_requests": (
        "request_id bigint, kind string, report_code string, run_date timestamp_ntz, "
        "run_date2 timestamp_ntz, product_category string, requested_by string, "
        "submitted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "case_rows": (
        "request_id bigint, report_code string, row_seq int, case_ref string, "
        "account_no string, customer_name string, product string, status string, "
        "opened_on date, due_at timestamp_ntz, balance decimal(18,2), days_open int, "
        "escalated boolean, comments string"
    ),
    "sla_summary_rows": (
        "request_id bigint, report_code string, row_seq int, priority string, "
        "product string, n_cases bigint, n_late bigint, pct_late double, note string"
    ),
    "export_attempts": (
        "attempt_id bigint, request_id bigint, attempt_no int, worker string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, status string, message string, "
        "n_bytes bigint, logged_at timestamp_ntz"
    ),
    "adhoc_reports": (
        "report_id bigint, report_name string, run_date timestamp_ntz, run_date2 timestamp_ntz, "
        "product_category string"
    ),
    "adhoc_rows": "report_id bigint, row_seq int, cells array<string>",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Report row tables: the exported columns of each, in sheet order.
REPORT_COLUMNS: dict[str, list[str]] = {
    "case_rows": [
        "case_ref", "account_no", "customer_name", "product", "status", "opened_on",
        "due_at", "balance", "days_open", "escalated", "comments",
    ],
    "sla_summary_rows": ["priority", "product", "n_cases", "n_late", "pct_late", "note"],
}

# A report is the rows of one source table sharing these columns.
REPORT_KEY: list[str] = ["request_id", "report_code"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_report_rows(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The report row tables, keyed by source table name."""
    return {name: read_table(spark, base_dir, name) for name in REPORT_COLUMNS}
