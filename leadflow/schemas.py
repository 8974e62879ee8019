"""Column lists and declared table schemas of the funnel warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 business columns of a lead export, in declared order.
FUNNEL_COLUMNS = [
    "id", "email",
    "created_month", "created_date",
    "lead_created_month", "lead_created_date",
    "mql_created_month", "mql_created_date",
    "sal_created_month", "sal_created_date",
    "first_touch_date", "last_touch_date",
    "account_first_touch", "account_last_touch",
    "channel_first_touch", "channel_last_touch",
    "campaign_first_touch", "campaign_last_touch",
    "identifier_first_touch", "identifier_last_touch",
    "icp_score", "lead_channel", "lead_type", "country",
    "qty_conversions",
    "is_new_lead", "converted_to_mql", "is_blank_mql", "converted_to_sal",
    "is_a", "is_b", "is_c", "is_d", "is_abc",
]

# Source position of a lead row: export file name and line number (header is line 1).
SOURCE_COLUMNS = ["src_file", "src_line"]

# Cast groups of the clean lead table.
MONTH_COLUMNS = ["created_month", "lead_created_month", "mql_created_month", "sal_created_month"]
TIMESTAMP_COLUMNS = [
    "created_date", "lead_created_date", "mql_created_date", "sal_created_date",
    "first_touch_date", "last_touch_date",
]
TEXT_COLUMNS = [
    "id", "email", "account_first_touch", "account_last_touch",
    "channel_first_touch", "channel_last_touch",
    "campaign_first_touch", "campaign_last_touch",
    "identifier_first_touch", "identifier_last_touch",
    "icp_score", "lead_channel", "lead_type", "country",
]
INTEGER_COLUMNS = ["qty_conversions"]
FLAG_COLUMNS = [
    "is_new_lead", "converted_to_mql", "is_blank_mql", "converted_to_sal",
    "is_a", "is_b", "is_c", "is_d", "is_abc",
]

# The seven columns of the monthly targets file.
TARGET_COLUMNS = ["conta", "canal_mkt", "etapa", "perfil", "mes", "meta", "data"]
TARGET_TEXT_COLUMNS = ["conta", "canal_mkt", "etapa", "perfil"]
TARGET_INTEGER_COLUMNS = ["mes", "meta"]

# Domain values used by the contract, the pivot and the quality checks.
PROFILES = ["A", "B", "C", "D"]
STAGES = ["LEAD", "MQL", "SAL"]
ACCOUNTS = ["Brasil", "Latam", "Partners", "Portugal"]
CHANNELS = ["Email", "Social", "Paid"]


def raw_funnel_schema(with_source: bool = True) -> T.StructType:
    """All-text schema of a lead export, optionally with its source position."""
    fields = [T.StructField(c, T.StringType(), True) for c in FUNNEL_COLUMNS]
    if with_source:
        fields += [T.StructField("src_file", T.StringType(), True),
                   T.StructField("src_line", T.LongType(), True)]
    return T.StructType(fields)


def raw_targets_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in TARGET_COLUMNS])


def clean_funnel_schema() -> T.StructType:
    """Declared types of the clean lead table."""
    fields = []
    for c in FUNNEL_COLUMNS:
        if c in MONTH_COLUMNS:
            t = T.DateType()
        elif c in TIMESTAMP_COLUMNS:
            t = T.TimestampNTZType()
        elif c in INTEGER_COLUMNS:
            t = T.LongType()
        elif c in FLAG_COLUMNS:
            t = T.BooleanType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


def clean_targets_schema() -> T.StructType:
    return T.StructType([
        T.StructField("conta", T.StringType()), T.StructField("canal_mkt", T.StringType()),
        T.StructField("etapa", T.StringType()), T.StructField("perfil", T.StringType()),
        T.StructField("mes", T.LongType()), T.StructField("meta", T.LongType()),
        T.StructField("data", T.DateType()),
    ])


# Declared delivery tables: (column, Spark SQL type, length limit or None).  CHAR/VARCHAR
# limits and 32-bit integers are what the warehouse enforces on insert.
DAILY_METRICS_DECLARED = [
    ("data_referencia", "date", None),
    ("account", "string", None),
    ("icp_score", "char(1)", 1),
    ("tipo_lead", "varchar(10)", 10),
    ("pais", "string", None),
    ("leads", "int", None),
    ("emails_unicos", "int", None),
    ("mqls", "int", None),
    ("sals", "int", None),
    ("ultimo_horario_conversao", "string", None),
    ("meta_leads_diaria", "double", None),
    ("meta_mql_diaria", "double", None),
    ("meta_sal_diaria", "double", None),
    ("taxa_lead_mql_pct", "double", None),
    ("taxa_mql_sal_pct", "double", None),
    ("leads_mtd", "int", None),
    ("mqls_mtd", "int", None),
    ("leads_vs_meta_mtd_pct", "double", None),
]

TOP_CAMPAIGNS_ALL_DECLARED = [
    ("campaign_last_touch", "string", None),
    ("icp_score", "char(1)", 1),
    ("leads", "int", None), ("mqls", "int", None), ("sals", "int", None),
    ("rank_leads", "int", None), ("rank_mqls", "int", None), ("rank_sals", "int", None),
]

TOP_CAMPAIGNS_HR_DECLARED = [
    ("campaign_last_touch", "string", None),
    ("leads_hr", "int", None),
]

DAILY_METRICS_COLUMNS = [c for c, _, _ in DAILY_METRICS_DECLARED]
TOP_CAMPAIGNS_ALL_COLUMNS = [c for c, _, _ in TOP_CAMPAIGNS_ALL_DECLARED]
TOP_CAMPAIGNS_HR_COLUMNS = [c for c, _, _ in TOP_CAMPAIGNS_HR_DECLARED]
CONTRACT_COLUMNS = [
    "null_id_count", "null_email_count", "null_last_touch_date_count",
    "invalid_icp_score_count", "duplicate_id_count", "validation_status",
]
