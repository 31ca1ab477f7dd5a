"""DuckDB reference queries for the jobs in `members`."""

from tillworks.plans.lines_sql import CUTOFF, REGISTRATION_DAYS

REGISTRATIONS = f"""(
    SELECT platform_id_value AS kyid, min(first_bind_time) AS tm_reg_time, tm_reg_time::DATE AS reg_date
    FROM member_bind
    WHERE platformid = 'taobao' AND platform_id_type = 'kyid' AND first_bind_time < {CUTOFF}
    GROUP BY 1
)"""

FIRST_REGISTRATION_SQL = f"""
SELECT kyid, tm_reg_time, reg_year, reg_month FROM {REGISTRATIONS} LEFT JOIN {REGISTRATION_DAYS} USING (reg_date)"""

MEMBERS_WITH_KID_SQL = f"""
SELECT member_detail_id::TEXT AS member_detail_id FROM birthday_history WHERE person_type = 2
UNION
SELECT id FROM crm_member WHERE has_kid = 1 AND join_time < {CUTOFF}"""

SCALPER_SHOPPERS_SQL = """
SELECT DISTINCT kyid FROM order_line SEMI JOIN scalper_order ON platform_order_id = replace(tmall_order_id, ',', '')"""

IS_SCALPER = f"coalesce(kyid IN ({SCALPER_SHOPPERS_SQL}), false)"


def with_demographics(lines_sql: str) -> str:
    return f"""(
    SELECT line.*, birthday,
           CASE crm_member.gender WHEN 0 THEN 'u' WHEN 1 THEN 'm' WHEN 2 THEN 'f' ELSE 'exception' END AS gender,
           (date_diff('day', birthday, DATE '2024-01-28') // 365)::INT AS age,
           if(member_detail_id::TEXT IN ({MEMBERS_WITH_KID_SQL}), 'y', 'n') AS has_kid
    FROM {lines_sql} line LEFT JOIN crm_member ON id = member_detail_id::TEXT
)"""
