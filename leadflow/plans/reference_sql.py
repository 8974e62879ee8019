"""DuckDB SQL stating what some jobs return, over the input tables registered as views
under their names.  The tests run each statement and compare it with its Spark job."""

from leadflow.functions.nulls import CSV_NULL_TOKENS
from leadflow.schemas import FUNNEL_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NULL_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


RAW_CONTRACT_REPORT_SQL = f"""
WITH r AS (SELECT {_tok('id')} AS id, {_tok('email')} AS email,
                  {_tok('last_touch_date')} AS last_touch_date, {_tok('icp_score')} AS icp_score
           FROM funnel_leads),
c AS (SELECT count(*) FILTER (WHERE id IS NULL) AS null_id_count,
             count(*) FILTER (WHERE email IS NULL) AS null_email_count,
             count(*) FILTER (WHERE last_touch_date IS NULL) AS null_last_touch_date_count,
             count(*) FILTER (WHERE icp_score IS NOT NULL AND icp_score NOT IN ('A','B','C','D'))
               AS invalid_icp_score_count,
             count(id) - count(DISTINCT id) AS duplicate_id_count
      FROM r)
SELECT *, CASE WHEN null_id_count + null_email_count + null_last_touch_date_count
                    + invalid_icp_score_count + duplicate_id_count > 0 THEN 'FAIL' ELSE 'PASS' END
          AS validation_status
FROM c
"""

DUPLICATE_ID_REPORT_SQL = f"""
WITH r AS (SELECT *, {_tok('id')} AS tid FROM funnel_leads)
SELECT tid AS id, count(*) AS occurrences, count(DISTINCT src_file) AS files,
       count(DISTINCT (id, email, created_month, created_date, lead_created_month,
             lead_created_date, mql_created_month, mql_created_date, sal_created_month,
             sal_created_date, first_touch_date, last_touch_date, account_first_touch,
             account_last_touch, channel_first_touch, channel_last_touch, campaign_first_touch,
             campaign_last_touch, identifier_first_touch, identifier_last_touch, icp_score,
             lead_channel, lead_type, country, qty_conversions, is_new_lead, converted_to_mql,
             is_blank_mql, converted_to_sal, is_a, is_b, is_c, is_d, is_abc)) AS distinct_versions,
       min(src_file) AS first_file, max(src_file) AS last_file
FROM r WHERE tid IS NOT NULL AND tid <> ''
GROUP BY tid HAVING count(*) >= 2
"""

INFER_TARGET_TYPES_SQL = f"""
WITH t AS (SELECT DISTINCT {_tok('conta')} AS conta, {_tok('canal_mkt')} AS canal_mkt,
                  {_tok('etapa')} AS etapa, {_tok('perfil')} AS perfil, {_tok('mes')} AS mes,
                  {_tok('meta')} AS meta, {_tok('data')} AS data FROM monthly_targets),
u AS (UNPIVOT (SELECT * FROM t) ON conta, canal_mkt, etapa, perfil, mes, meta, data
      INTO NAME column_name VALUE v),
n AS (SELECT column_name, count(*) FILTER (WHERE NOT regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?'))
             AS non_numeric_count FROM u GROUP BY column_name)
SELECT column_name, CASE WHEN non_numeric_count = 0 THEN 'double' ELSE 'string' END AS inferred_type,
       non_numeric_count
FROM n
"""

ID_FORMAT_AUDIT_SQL = f"""
WITH r AS (SELECT {_tok('id')} AS id FROM funnel_leads),
k AS (SELECT id, CASE WHEN id IS NULL OR id = '' THEN 'missing'
                      WHEN regexp_full_match(id, '\\s+') THEN 'blank'
                      WHEN regexp_full_match(id, '[0-9a-f]{{12}}') THEN 'hex12'
                      WHEN regexp_full_match(id, '[0-9]+') THEN 'numeric'
                      ELSE 'other' END AS kind FROM r)
SELECT kind, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       CASE WHEN kind = 'numeric'
            THEN count(DISTINCT id) - count(DISTINCT TRY_CAST(id AS HUGEINT)) ELSE 0 END
         AS numeric_collisions
FROM k GROUP BY kind
"""

# The corrected clean table's text columns: CSV NULL tokens, rows without id dropped, the
# first row per exact id in (src_file, src_line) order.
_CLEAN_TEXT = f"""
WITH t AS (SELECT {_tok('id')} AS id, {_tok('email')} AS email,
                  {_tok('last_touch_date')} AS last_touch_date, {_tok('icp_score')} AS icp_score,
                  {_tok('campaign_last_touch')} AS campaign_last_touch, {_tok('lead_type')} AS lead_type,
                  src_file, src_line FROM funnel_leads),
clean AS (SELECT * FROM t WHERE id IS NOT NULL AND id <> ''
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, src_line) = 1)
"""

TOP_CAMPAIGNS_HR_CORRECTED_SQL = _CLEAN_TEXT + """
SELECT campaign_last_touch, count(id) AS leads_hr FROM clean
WHERE lead_type = 'HR' AND campaign_last_touch IS NOT NULL
GROUP BY campaign_last_touch ORDER BY leads_hr DESC, campaign_last_touch LIMIT 5
"""

CAMPAIGN_PROFILE_SHARE_SQL = _CLEAN_TEXT + """
SELECT campaign_last_touch, icp_score, count(id) AS leads,
       count(id) / sum(count(id)) OVER (PARTITION BY campaign_last_touch) AS share
FROM clean WHERE campaign_last_touch IS NOT NULL GROUP BY campaign_last_touch, icp_score
"""

CONTRACT_REPORT_CORRECTED_SQL = _CLEAN_TEXT + """
, c AS (SELECT count(*) FILTER (WHERE id IS NULL) AS null_id_count,
             count(*) FILTER (WHERE email IS NULL) AS null_email_count,
             count(*) FILTER (WHERE last_touch_date IS NULL OR NOT regexp_full_match(last_touch_date,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?'))
               AS null_last_touch_date_count,
             count(*) FILTER (WHERE icp_score IS NOT NULL AND icp_score NOT IN ('A','B','C','D'))
               AS invalid_icp_score_count,
             count(id) - count(DISTINCT id) AS duplicate_id_count
      FROM clean)
SELECT *, CASE WHEN null_id_count + null_email_count + null_last_touch_date_count
                    + invalid_icp_score_count + duplicate_id_count > 0 THEN 'FAIL' ELSE 'PASS' END
          AS validation_status
FROM c
"""

_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _local_ts(c: str, shift: str = " - INTERVAL 3 HOUR") -> str:
    """ISO text at its offset (none or Z is UTC) as the wall clock at UTC-03:00 (or, with
    no ``shift``, at UTC)."""
    off = f"regexp_extract({c}, '([+-][0-9]{{2}}):([0-9]{{2}})$', 1)"
    offm = f"regexp_extract({c}, '([+-][0-9]{{2}}):([0-9]{{2}})$', 2)"
    minutes = (f"CASE WHEN {off} = '' THEN 0 ELSE CAST({off} AS INTEGER) * 60 "
               f"+ sign(CAST({off} AS INTEGER)) * CAST({offm} AS INTEGER) END")
    wall = f"CAST(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP)"
    return (f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN "
            f"{wall} - to_minutes(CAST({minutes} AS BIGINT)){shift} END")


def _flag(c: str, default: str = "false") -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) <> 0 WHEN lower({t}) = 'true' THEN true "
            f"WHEN lower({t}) = 'false' THEN false ELSE {default} END")


def _text(c: str, null_text: str | None) -> str:
    return _tok(c) if null_text is None else f"coalesce({_tok(c)}, '{null_text}')"


def _clean_typed(null_text: str | None, flag_default: str) -> str:
    """The clean table with the columns the daily reports read, for one preset."""
    def tx(c):
        return _text(c, null_text)

    return f"""
WITH t AS (SELECT {_tok('id')} AS id, {tx('email')} AS email,
                  {_tok('last_touch_date')} AS ltd_text, {tx('icp_score')} AS icp_score,
                  {tx('account_last_touch')} AS account_last_touch, {tx('lead_type')} AS lead_type,
                  {tx('country')} AS country,
                  {_tok('converted_to_mql')} AS mql_text, {_tok('converted_to_sal')} AS sal_text,
                  src_file, src_line FROM funnel_leads),
first_rows AS (SELECT * FROM t WHERE id IS NOT NULL AND id <> ''
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, src_line) = 1),
clean AS (SELECT *, {_local_ts('ltd_text')} AS last_touch_date,
                 {_flag('mql_text', flag_default)} AS converted_to_mql,
                 {_flag('sal_text', flag_default)} AS converted_to_sal
          FROM first_rows)
"""


# The corrected clean table with the columns the reports below read.
_CLEAN_TYPED = f"""
WITH t AS (SELECT {_tok('id')} AS id, {_tok('email')} AS email,
                  {_tok('last_touch_date')} AS ltd_text, {_tok('icp_score')} AS icp_score,
                  {_tok('account_last_touch')} AS account_last_touch,
                  {_tok('account_first_touch')} AS account_first_touch,
                  {_tok('channel_last_touch')} AS channel_last_touch,
                  {_tok('channel_first_touch')} AS channel_first_touch,
                  {_tok('lead_type')} AS lead_type, {_tok('country')} AS country,
                  {_tok('converted_to_mql')} AS mql_text, {_tok('converted_to_sal')} AS sal_text,
                  src_file, src_line FROM funnel_leads),
first_rows AS (SELECT * FROM t WHERE id IS NOT NULL AND id <> ''
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, src_line) = 1),
clean AS (SELECT *, {_local_ts('ltd_text')} AS last_touch_date,
                 {_flag('mql_text')} AS converted_to_mql, {_flag('sal_text')} AS converted_to_sal
          FROM first_rows)
"""

MONTHLY_FUNNEL_SUMMARY_SQL = _CLEAN_TYPED + """
SELECT strftime(last_touch_date, '%Y-%m') AS mes_ano, account_last_touch AS account, icp_score,
       count(id) AS leads, count(DISTINCT email) AS emails_unicos,
       count(*) FILTER (WHERE converted_to_mql) AS mqls, count(*) FILTER (WHERE converted_to_sal) AS sals,
       (count(*) FILTER (WHERE converted_to_mql))::DOUBLE / count(id) AS taxa_lead_mql,
       CASE WHEN count(*) FILTER (WHERE converted_to_mql) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE converted_to_sal))::DOUBLE / count(*) FILTER (WHERE converted_to_mql) END
         AS taxa_mql_sal
FROM clean WHERE last_touch_date IS NOT NULL
GROUP BY ALL
"""

TOUCH_TRANSITIONS_SQL = _CLEAN_TYPED + """
SELECT channel_first_touch, channel_last_touch, account_first_touch, account_last_touch,
       count(id) AS leads, count(*) FILTER (WHERE converted_to_mql) AS mqls
FROM clean GROUP BY ALL
"""

HOURLY_LEAD_PROFILE_SQL = _CLEAN_TYPED + """
SELECT account_last_touch AS account, isodow(last_touch_date)::INTEGER AS weekday,
       hour(last_touch_date)::INTEGER AS hour, count(id) AS leads,
       count(*) FILTER (WHERE converted_to_mql) AS mqls
FROM clean WHERE last_touch_date IS NOT NULL GROUP BY ALL
"""


def _whole(c: str) -> str:
    d = f"TRY_CAST(trim({c}) AS DECIMAL(38,9))"
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END")


def _pivot(null_text: str | None, date_format: str) -> str:
    """Targets pivot: NULL tokens, exact duplicate lines removed, whole numbers, the
    reference date read with ``date_format``, e-mail channel only."""
    def tx(c):
        return _text(c, null_text)

    return f"""
targets AS (SELECT DISTINCT {_tok('conta')} AS conta, {_tok('canal_mkt')} AS canal_mkt,
                   {_tok('etapa')} AS etapa, {_tok('perfil')} AS perfil, {_tok('mes')} AS mes,
                   {_tok('meta')} AS meta, {_tok('data')} AS data FROM monthly_targets),
typed AS (SELECT {tx('conta')} AS conta, {tx('canal_mkt')} AS canal_mkt, {tx('etapa')} AS etapa,
                 {tx('perfil')} AS perfil, {_whole('mes')} AS mes, {_whole('meta')} AS meta,
                 CASE WHEN regexp_full_match(data, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                      THEN CAST(TRY_STRPTIME(data, '{date_format}') AS DATE) END AS data FROM targets),
month_targets AS (SELECT conta, CAST(year(data) AS VARCHAR) || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') AS mes_ano,
                 perfil AS icp_score,
                 coalesce(sum(CASE WHEN etapa = 'LEAD' THEN meta ELSE 0 END), 0) AS meta_leads,
                 coalesce(sum(CASE WHEN etapa = 'MQL' THEN meta ELSE 0 END), 0) AS meta_mql,
                 coalesce(sum(CASE WHEN etapa = 'SAL' THEN meta ELSE 0 END), 0) AS meta_sal
          FROM typed WHERE canal_mkt = 'Email' GROUP BY ALL)
"""


_PIVOT_CORRECTED = _pivot(None, "%d/%m/%Y")
_PIVOT_PARITY = _pivot("None", "%m/%d/%Y")

def _daily_sql(clean: str, pivot: str, on_account: bool) -> str:
    account = " AND d.account = p.conta" if on_account else ""
    return clean + ", " + pivot + f""",
daily AS (SELECT CAST(last_touch_date AS DATE) AS data_referencia, account_last_touch AS account,
                 icp_score, left(lead_type, 10) AS tipo_lead, country AS pais,
                 count(id) AS leads, count(DISTINCT email) AS emails_unicos,
                 count(*) FILTER (WHERE converted_to_mql) AS mqls,
                 count(*) FILTER (WHERE converted_to_sal) AS sals,
                 max(strftime(last_touch_date, '%H:%M:%S')) AS ultimo_horario_conversao
          FROM clean WHERE last_touch_date IS NOT NULL GROUP BY ALL),
j AS (SELECT d.*, strftime(d.data_referencia, '%Y-%m') AS mes_ano, p.meta_leads, p.meta_mql, p.meta_sal
      FROM daily d LEFT JOIN month_targets p
        ON strftime(d.data_referencia, '%Y-%m') = p.mes_ano AND d.icp_score = p.icp_score{account})
SELECT data_referencia, account, icp_score, tipo_lead, pais, leads, emails_unicos, mqls, sals,
       ultimo_horario_conversao,
       coalesce(meta_leads::DOUBLE / 30, 0) AS meta_leads_diaria,
       coalesce(meta_mql::DOUBLE / 30, 0) AS meta_mql_diaria,
       coalesce(meta_sal::DOUBLE / 30, 0) AS meta_sal_diaria,
       mqls::DOUBLE / leads AS taxa_lead_mql_pct,
       CASE WHEN mqls = 0 THEN NULL ELSE sals::DOUBLE / mqls END AS taxa_mql_sal_pct,
       CAST(sum(leads) OVER w AS BIGINT) AS leads_mtd,
       CAST(sum(mqls) OVER w AS BIGINT) AS mqls_mtd,
       CASE WHEN sum(coalesce(meta_leads, 0)) OVER w = 0 THEN NULL
            ELSE sum(leads) OVER w / (sum(coalesce(meta_leads, 0)) OVER w / 30.0)::DOUBLE END
         AS leads_vs_meta_mtd_pct
FROM j
WINDOW w AS (PARTITION BY mes_ano, account, icp_score, tipo_lead, pais ORDER BY data_referencia
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


DAILY_METRICS_CORRECTED_SQL = _daily_sql(_clean_typed(None, "false"), _PIVOT_CORRECTED, True)
DAILY_METRICS_SQL = _daily_sql(_clean_typed("None", "true"), _PIVOT_PARITY, False)

TARGET_PIVOT_CORRECTED_SQL = "WITH " + _PIVOT_CORRECTED + "SELECT * FROM month_targets"
TARGET_PIVOT_SQL = "WITH " + _PIVOT_PARITY + "SELECT * FROM month_targets"


def _clean_table(null_text: str | None, flag_default: str, with_month: bool) -> str:
    """The clean lead table's described columns for one preset."""
    def tx(c):
        return _text(c, null_text)

    month = (", CASE WHEN regexp_full_match(created_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(created_month AS DATE) END AS created_month") if with_month else ""
    return f"""
WITH t AS (SELECT *, {_tok('id')} AS tid FROM funnel_leads),
first_rows AS (SELECT * FROM t WHERE tid IS NOT NULL AND tid <> ''
               QUALIFY row_number() OVER (PARTITION BY tid ORDER BY src_file, src_line) = 1),
typed AS (SELECT {tx('id')} AS id, {tx('email')} AS email,
                 {_local_ts(_tok('last_touch_date'))} AS last_touch_date,
                 {_tok('created_month')} AS created_month,
                 {tx('account_last_touch')} AS account_last_touch,
                 {tx('campaign_last_touch')} AS campaign_last_touch, {tx('icp_score')} AS icp_score,
                 {tx('lead_type')} AS lead_type, {tx('country')} AS country,
                 {_whole(_tok('qty_conversions'))} AS qty_conversions,
                 {_flag(_tok('converted_to_mql'), flag_default)} AS converted_to_mql,
                 {_flag(_tok('converted_to_sal'), flag_default)} AS converted_to_sal
          FROM first_rows)
SELECT id, email, last_touch_date{month}, account_last_touch, campaign_last_touch, icp_score,
       lead_type, country, qty_conversions, converted_to_mql, converted_to_sal
FROM typed
"""


CLEAN_FUNNEL_CORRECTED_SQL = _clean_table(None, "false", with_month=False)
CLEAN_FUNNEL_SQL = _clean_table("None", "true", with_month=True)


def _pairs_ranked(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql}),
pairs AS (SELECT campaign_last_touch, icp_score, count(id) AS leads,
                 count(*) FILTER (WHERE converted_to_mql) AS mqls,
                 count(*) FILTER (WHERE converted_to_sal) AS sals
          FROM clean WHERE campaign_last_touch IS NOT NULL GROUP BY ALL)
SELECT campaign_last_touch, icp_score, leads, mqls, sals,
       rank() OVER (ORDER BY leads DESC) AS rank_leads,
       rank() OVER (ORDER BY mqls DESC) AS rank_mqls,
       rank() OVER (ORDER BY sals DESC) AS rank_sals
FROM pairs
"""


def _top_pairs(clean_sql: str) -> str:
    return (f"SELECT * FROM ({_pairs_ranked(clean_sql)}) ORDER BY leads DESC, mqls DESC, sals DESC, "
            "campaign_last_touch ASC NULLS LAST, icp_score ASC NULLS LAST LIMIT 5")


CAMPAIGN_RANKS_SQL = _pairs_ranked(CLEAN_FUNNEL_CORRECTED_SQL)
TOP_CAMPAIGNS_ALL_CORRECTED_SQL = _top_pairs(CLEAN_FUNNEL_CORRECTED_SQL)
TOP_CAMPAIGNS_ALL_SQL = _top_pairs(CLEAN_FUNNEL_SQL)

TOP_CAMPAIGNS_HR_SQL = f"""
WITH clean AS ({CLEAN_FUNNEL_SQL})
SELECT campaign_last_touch, count(id) AS leads_hr FROM clean
WHERE lead_type = 'HR' AND campaign_last_touch IS NOT NULL
GROUP BY campaign_last_touch ORDER BY leads_hr DESC, campaign_last_touch LIMIT 5
"""

CONTRACT_REPORT_SQL = f"""
WITH clean AS ({CLEAN_FUNNEL_SQL}),
c AS (SELECT count(*) FILTER (WHERE id IS NULL) AS null_id_count,
             count(*) FILTER (WHERE email IS NULL) AS null_email_count,
             count(*) FILTER (WHERE last_touch_date IS NULL) AS null_last_touch_date_count,
             count(*) FILTER (WHERE icp_score IS NOT NULL AND icp_score NOT IN ('A','B','C','D'))
               AS invalid_icp_score_count,
             count(id) - count(DISTINCT id) AS duplicate_id_count
      FROM clean)
SELECT *, CASE WHEN null_id_count + null_email_count + null_last_touch_date_count
                    + invalid_icp_score_count + duplicate_id_count > 0 THEN 'FAIL' ELSE 'PASS' END
          AS validation_status
FROM c
"""

_PAIRS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM funnel_leads" for c in FUNNEL_COLUMNS)

FUNNEL_COLUMN_PROFILE_SQL = f"""
WITH u AS ({_PAIRS})
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM u GROUP BY column_name
"""

LATE_ROWS_REPORT_SQL = f"""
WITH r AS (SELECT src_file, {_tok('last_touch_date')} AS t FROM funnel_leads),
d AS (SELECT src_file, CAST({_local_ts('t', '')} AS DATE) AS touch,
             CAST(regexp_extract(src_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS export
      FROM r)
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE touch IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE export - touch > 2) AS late_rows,
       CAST(max(export - touch) AS BIGINT) AS max_delay_days
FROM d GROUP BY src_file
"""
