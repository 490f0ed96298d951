"""SQL fragments shared by the jobs' reference SQL (DuckDB dialect)."""

from riskline.functions.text import WS_CLASS

# Trim Python white space on both ends.
TRIM_PATTERN = "\\A" + WS_CLASS + "+|" + WS_CLASS + "+\\z"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '{TRIM_PATTERN}', '', 'g')"


def nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def money(expr: str, scale: str = "DECIMAL(15,2)") -> str:
    """Shortest decimal form of a double, rounded half away from zero."""
    return f"CAST(CAST({nan_null(expr)} AS VARCHAR) AS {scale})"


# Applications with NaN read as null.
APPS = f"""WITH apps AS (
  SELECT * REPLACE (
    {nan_null('income_annual')} AS income_annual,
    {nan_null('total_debt')} AS total_debt,
    {nan_null('loan_amount')} AS loan_amount,
    {nan_null('interest_rate')} AS interest_rate)
  FROM loan_applications)"""

# Current version per application_id.
CURRENT = APPS + """,
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id
                                 ORDER BY ingested_at DESC, row_seq DESC) AS _rn
    FROM apps) WHERE _rn = 1)"""

SCORE = ("(({d}) / 95e0) * 0.5e0 + ((800 - ({b})) / 400e0) * 0.3e0 + (({l}) / 4e0) * 0.2e0")


def score(d: str, b: str, l: str) -> str:
    return "(" + SCORE.format(d=d, b=b, l=l) + ")"


def pd(score_expr: str) -> str:
    return f"CASE WHEN {score_expr} IS NOT NULL THEN least(greatest({score_expr}, 0e0), 1e0) END"


def tier(pd_expr: str) -> str:
    return (f"CASE WHEN {pd_expr} <= 0.2e0 THEN 'Low' WHEN {pd_expr} <= 0.45e0 THEN 'Medium' "
            f"WHEN {pd_expr} IS NOT NULL THEN 'High' END")


def decision(tier_expr: str) -> str:
    return (f"CASE {tier_expr} WHEN 'Low' THEN 'APPROVED' WHEN 'Medium' THEN "
            f"'APPROVED WITH CONDITIONS' WHEN 'High' THEN 'REJECTED' END")


def limit(tier_expr: str, income: str) -> str:
    return (f"CASE WHEN {income} IS NULL THEN NULL WHEN {tier_expr} = 'Low' THEN "
            f"least({income} * 0.4e0, 80000000e0) WHEN {tier_expr} = 'Medium' THEN "
            f"least({income} * 0.2e0, 35000000e0) END")


def rate(tier_expr: str) -> str:
    return f"CASE {tier_expr} WHEN 'Low' THEN 0.105e0 WHEN 'Medium' THEN 0.185e0 END"


def pseudonym(expr: str) -> str:
    t = trim(expr)
    return f"CASE WHEN {t} <> '' THEN sha256({t} || :salt) END"


WS_RUN_PATTERN = WS_CLASS + "+"


def mask_word(w: str) -> str:
    return (f"CASE WHEN length({w}) <= 2 THEN left({w}, 1) || '*' "
            f"ELSE left({w}, 1) || repeat('*', length({w}) - 2) || right({w}, 1) END")


def mask_name(expr: str) -> str:
    t = trim(expr)
    words = f"regexp_split_to_array({t}, '{WS_RUN_PATTERN}')"
    return (f"CASE WHEN {expr} IS NULL OR {t} = '' THEN 'Unknown' ELSE "
            f"array_to_string(list_transform({words}, lambda w: {mask_word('w')}), ' ') END")


def mask_email(expr: str, placeholder: str = "hidden@example.invalid") -> str:
    t = trim(expr)
    local = f"regexp_extract({t}, '^([^@]+)@', 1)"
    domain = f"regexp_extract({t}, '^[^@]+(@[^\\n]+)', 1)"
    return (f"CASE WHEN {expr} IS NULL OR {t} = '' THEN '{placeholder}' "
            f"WHEN NOT regexp_matches({t}, '^[^@]+@[^\\n]') THEN 'invalid_email@mask.id' "
            f"ELSE {mask_word(local)} || {domain} END")
