"""DuckDB reference SQL for the education queries, except approximate, random and model outputs."""

from tierline.plans.education.ingest import RECORD_SCHEMA

_MEASURES = [name for name, data_type in RECORD_SCHEMA.items() if data_type == "double"]
_IMPUTE_TEMPLATE = "coalesce({0}, CASE WHEN grade IS NOT NULL THEN {1}({0}) OVER (PARTITION BY grade) END)"
_CLIP_TEMPLATE = "CASE WHEN {0} < 0 THEN 0 WHEN {0} > {1} THEN {1} ELSE {0} END AS {0}"
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"

_RECORDS_CTE = rf"""
WITH raw AS (
    SELECT * REPLACE ({", ".join(f"if(isnan({m}), NULL, {m}) AS {m}" for m in _MEASURES)})
    FROM school_enrollment
), filled AS (
    SELECT * REPLACE (
        regexp_replace(district, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS district,
        {_IMPUTE_TEMPLATE.format("enrolled_students", "median")} AS enrolled_students,
        {_IMPUTE_TEMPLATE.format("avg_exam_score", "avg")} AS avg_exam_score,
        {_IMPUTE_TEMPLATE.format("pass_percentage", "avg")} AS pass_percentage,
        {_IMPUTE_TEMPLATE.format("attendance_rate", "avg")} AS attendance_rate,
        {_IMPUTE_TEMPLATE.format("learning_growth_index", "median")} AS learning_growth_index)
    FROM raw
), cleaned AS MATERIALIZED (
    SELECT * REPLACE (
        CASE WHEN district = '' THEN '' ELSE array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(district, '\pL+|\PL')],
            '') END AS district,
        CASE WHEN lower(gender) IN ('m', 'male') THEN 'Male'
             WHEN lower(gender) IN ('f', 'female') THEN 'Female' END AS gender,
        {_CLIP_TEMPLATE.format("avg_exam_score", 100)}, {_CLIP_TEMPLATE.format("pass_percentage", 100)},
        {_CLIP_TEMPLATE.format("attendance_rate", 100)}, {_CLIP_TEMPLATE.format("learning_growth_index", 1)})
    FROM filled
)"""

_TOTAL_ENROLLMENT = "sum(enrolled_students) AS total_enrollment"
_AVG_ENROLLMENT = "avg(enrolled_students) AS avg_enrollment"
_AVG_EXAM_SCORE = "avg(avg_exam_score) AS avg_exam_score"
_AVG_PASS_RATE = "avg(pass_percentage) AS avg_pass_rate"
_AVG_ATTENDANCE = "avg(attendance_rate) AS avg_attendance"
_AVG_GROWTH = "avg(learning_growth_index) AS avg_learning_growth"
_AVG_SKILL = "avg(skill_index) AS avg_skill_index"
_AVG_DIGITAL_ACCESS = "avg(digital_access_percentage) AS avg_digital_access"
_AVG_REMEDIAL = "avg(remedial_percentage) AS avg_remedial"
_AVG_PARTICIPATION = "avg(exam_participation_rate) AS avg_exam_participation"
_AVG_SCHOLARSHIP = "avg(scholarship_percentage) AS avg_scholarship"
_AVG_STUDENT_TEACHER_RATIO = "avg(student_teacher_ratio) AS avg_student_teacher_ratio"
_SCHOOL_KEYS = "school_id, school_name, district"
_FROM_CLEANED_GROUPED = "FROM cleaned GROUP BY ALL"

CLEAN_ENROLLMENT = f"{_RECORDS_CTE} SELECT * FROM cleaned"

DISTRICT_ALIASES = f"""{_RECORDS_CTE}
SELECT regexp_replace(c.district, '  +', ' ', 'g') AS district, count(*) AS record_count,
    count(*) FILTER (contains(c.district, '  ')) AS aliased_records,
    count(DISTINCT raw.district) AS spellings, sum(c.enrolled_students) AS total_enrollment
FROM cleaned c JOIN raw USING (record_id) GROUP BY 1"""

CLEANING_VALIDATION = f"""{_RECORDS_CTE}
SELECT {" + ".join(f"count(*) - count({name})" for name in RECORD_SCHEMA)} AS missing_values,
    count(*) FILTER (gender IS NULL OR gender NOT IN ('Male', 'Female')) AS invalid_gender,
    count(*) - count(*) FILTER (academic_year BETWEEN 2020 AND 2024) AS invalid_years,
    count(*) FILTER (avg_exam_score NOT BETWEEN 0 AND 100) AS invalid_scores,
    count(*) FILTER (pass_percentage NOT BETWEEN 0 AND 100) AS invalid_pass,
    count(*) FILTER (attendance_rate NOT BETWEEN 0 AND 100) AS invalid_attendance,
    count(*) FILTER (learning_growth_index NOT BETWEEN 0 AND 1) AS invalid_growth
FROM cleaned"""

QUALITY_PROFILE = " UNION ALL ".join(
    [
        f"""{_RECORDS_CTE}
        SELECT 'rows' AS measure, NULL::VARCHAR AS column_name, NULL::VARCHAR AS item,
            count(*)::DOUBLE AS value FROM raw""",
        "SELECT 'columns', NULL, NULL, 24",
        """SELECT 'duplicate_rows', NULL, NULL, (SELECT count(*) FROM raw) - count(*)
        FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM raw)""",
        *(
            f"SELECT 'missing', '{c}', NULL, count(*) - count({c}) FROM raw"
            for c in RECORD_SCHEMA
        ),
        *(
            f"""SELECT 'frequency', '{name}', {name}::VARCHAR, count(*)
            FROM raw WHERE {name} IS NOT NULL GROUP BY {name}"""
            for name in ("gender", "district", "academic_year")
        ),
        *(
            f"SELECT '{agg_func}', '{name}', NULL, {agg_func}({name}) FROM raw"
            for name in ("avg_exam_score", "pass_percentage", "attendance_rate")
            for agg_func in ("min", "max")
        ),
    ]
)

YEAR_TRENDS = f"{_RECORDS_CTE} SELECT academic_year, {_TOTAL_ENROLLMENT}, {_AVG_EXAM_SCORE}, {_AVG_GROWTH} {_FROM_CLEANED_GROUPED}"
GENDER_ENROLLMENT = (
    f"{_RECORDS_CTE} SELECT gender, {_TOTAL_ENROLLMENT} {_FROM_CLEANED_GROUPED}"
)
GRADE_ENROLLMENT = (
    f"{_RECORDS_CTE} SELECT grade, {_TOTAL_ENROLLMENT} {_FROM_CLEANED_GROUPED}"
)
DISTRICT_GROWTH_MOMENTUM = f"{_RECORDS_CTE} SELECT district, academic_year, {_AVG_GROWTH} {_FROM_CLEANED_GROUPED}"

ENROLLMENT_VS_TARGET = f"""
SELECT academic_year, total_enrollment, 500000000::BIGINT AS target,
    target - total_enrollment AS gap, total_enrollment / target AS achieved_ratio
FROM ({YEAR_TRENDS})"""

DISTRICT_SCORECARD = f"""{_RECORDS_CTE}
SELECT district, {_TOTAL_ENROLLMENT}, {_AVG_PASS_RATE}, {_AVG_ATTENDANCE}, {_AVG_EXAM_SCORE}, {_AVG_SKILL} {_FROM_CLEANED_GROUPED}"""

DISTRICT_RESOURCES = f"""{_RECORDS_CTE}
SELECT district, {_AVG_ENROLLMENT}, {_AVG_STUDENT_TEACHER_RATIO}, {_AVG_DIGITAL_ACCESS}, {_AVG_PASS_RATE}, {_AVG_SKILL}, {_AVG_GROWTH} {_FROM_CLEANED_GROUPED}"""

DISTRICT_PERFORMANCE_GAP = f"""{_RECORDS_CTE}
SELECT district, max(pass_percentage) AS best_school_pass_rate,
    min(pass_percentage) AS worst_school_pass_rate,
    max(pass_percentage) - min(pass_percentage) AS performance_gap {_FROM_CLEANED_GROUPED}"""

SCHOOL_PERFORMANCE = f"""{_RECORDS_CTE}
SELECT {_SCHOOL_KEYS}, academic_year, {_AVG_EXAM_SCORE}, {_AVG_PASS_RATE}, {_AVG_ATTENDANCE}, {_AVG_GROWTH}, {_AVG_SKILL},
    {_AVG_ENROLLMENT} {_FROM_CLEANED_GROUPED}"""

HIGH_PERFORMING_SCHOOLS = f"""
SELECT * EXCLUDE (avg_enrollment) FROM ({SCHOOL_PERFORMANCE})
WHERE round(avg_pass_rate, 9) >= 80 AND round(avg_attendance, 9) >= 85"""

SCHOOL_STABILITY = f"""{_RECORDS_CTE}
SELECT {_SCHOOL_KEYS}, avg(avg_exam_score) AS exam_mean_score,
    stddev_samp(avg_exam_score) AS exam_standard_deviation_score,
    avg(pass_percentage) AS mean_pass_rate,
    stddev_samp(pass_percentage) AS pass_rate_standard_deviation {_FROM_CLEANED_GROUPED}"""

SCHOOL_EARLY_WARNING = f"""{_RECORDS_CTE}
SELECT {_SCHOOL_KEYS}, {_AVG_ATTENDANCE}, {_AVG_PARTICIPATION}, {_AVG_REMEDIAL}, {_AVG_PASS_RATE}, {_AVG_GROWTH} {_FROM_CLEANED_GROUPED}"""

_SCHOOL_YEARS = f"""{_RECORDS_CTE}
SELECT {_SCHOOL_KEYS}, academic_year, {_AVG_ATTENDANCE}, {_AVG_PASS_RATE}, {_AVG_GROWTH}, {_AVG_SKILL}, {_AVG_DIGITAL_ACCESS},
    {_AVG_REMEDIAL} {_FROM_CLEANED_GROUPED}"""

DROPOUT_RISK = f"""
SELECT *,
    0.25 * (1 - avg_attendance / 100) + 0.25 * (1 - avg_pass_rate / 100)
        + 0.15 * (1 - avg_learning_growth) + 0.15 * (1 - avg_skill_index / 100)
        + 0.10 * (1 - avg_digital_access / 100) + 0.10 * avg_remedial / 100 AS dropout_risk_score,
    CASE WHEN round(dropout_risk_score, 9) >= 0.35 THEN 'High'
         WHEN round(dropout_risk_score, 9) >= 0.20 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM ({_SCHOOL_YEARS})"""

SCHOOL_RANKING = f"""
SELECT *, rank() OVER (ORDER BY round(school_score, 9) DESC NULLS LAST) AS overall_rank,
    rank() OVER (PARTITION BY district ORDER BY round(school_score, 9) DESC NULLS LAST)
        AS district_rank
FROM (
    SELECT *, 0.35 * avg_pass_rate + 0.25 * avg_attendance + 20 * avg_learning_growth
        + 0.20 * avg_skill_index AS school_score
    FROM ({_SCHOOL_YEARS})
)"""

_CHANGE_TEMPLATE = """last({0} ORDER BY academic_year NULLS FIRST, record_id)
    - first({0} ORDER BY academic_year NULLS FIRST, record_id)"""

SCHOOL_TRAJECTORY = f"""{_RECORDS_CTE}, changes AS (
    SELECT {_SCHOOL_KEYS}, first_year, last_year,
        {_CHANGE_TEMPLATE.format("pass_percentage")} AS pass_rate_change,
        {_CHANGE_TEMPLATE.format("learning_growth_index")} AS learning_growth_change,
        {_CHANGE_TEMPLATE.format("skill_index")} AS skill_index_change
    FROM cleaned JOIN (
        SELECT school_id, min(academic_year) AS first_year, max(academic_year) AS last_year
        {_FROM_CLEANED_GROUPED}) USING (school_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN round(learning_growth_change, 9) > 0.10 THEN 'Fast Improver'
               WHEN round(learning_growth_change, 9) > 0.02 THEN 'Slow Improver'
               WHEN round(learning_growth_change, 9) < -0.02 THEN 'Declining'
               ELSE 'Stagnant' END AS trajectory_type
FROM changes"""

ENROLLMENT_GROWTH = f"""{_RECORDS_CTE}, school_years AS (
    SELECT school_id, academic_year, coalesce(sum(enrolled_students), 0) AS total,
        {_AVG_ATTENDANCE}, {_AVG_PASS_RATE}, {_AVG_EXAM_SCORE}, {_AVG_GROWTH}, {_AVG_SKILL}, {_AVG_DIGITAL_ACCESS}, {_AVG_SCHOLARSHIP}, {_AVG_STUDENT_TEACHER_RATIO}
    FROM cleaned WHERE school_id IS NOT NULL AND academic_year IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT school_id, academic_year, total AS total_enrollment,
        lag(total) OVER (PARTITION BY school_id ORDER BY academic_year) AS prev_enrollment,
        (total - prev_enrollment) / nullif(prev_enrollment, 0) AS enrollment_growth,
        * EXCLUDE (school_id, academic_year, total)
    FROM school_years
)
SELECT * FROM compared WHERE COLUMNS(*) IS NOT NULL"""

_INDICATORS = {
    "attendance_rate": "avg_attendance",
    "pass_percentage": "avg_pass_rate",
    "learning_growth_index": "avg_learning_growth",
    "skill_index": "avg_skill_index",
    "digital_access_percentage": "avg_digital_access",
    "remedial_percentage": "avg_remedial",
    "exam_participation_rate": "avg_exam_participation",
    "student_teacher_ratio": "avg_student_teacher_ratio",
}
_SCHOOLS_CTE = f"""{_RECORDS_CTE}, schools AS MATERIALIZED (
    SELECT school_id, {_AVG_ATTENDANCE}, {_AVG_PASS_RATE}, {_AVG_EXAM_SCORE}, {_AVG_GROWTH}, {_AVG_SKILL}, {_AVG_DIGITAL_ACCESS},
        {_AVG_REMEDIAL}, {_AVG_PARTICIPATION}, {_AVG_STUDENT_TEACHER_RATIO}
    FROM cleaned WHERE school_id IS NOT NULL GROUP BY ALL
)"""

QUARTILE_CUTOFFS = _SCHOOLS_CTE + " UNION ALL ".join(
    f"""
SELECT '{indicator}' AS indicator, count({metric}) AS school_count,
    quantile_cont({metric}, 0.25) AS cutoff FROM schools"""
    for indicator, metric in _INDICATORS.items()
)

_IN_ANY_BOTTOM_QUARTILE = " OR ".join(
    f"round({metric}, 9) <= (SELECT round(quantile_cont({metric}, 0.25), 9) FROM schools)"
    for metric in _INDICATORS.values()
)

QUARTILE_RISK_LABELS = f"""{_SCHOOLS_CTE}
SELECT *, if({_IN_ANY_BOTTOM_QUARTILE}, 1, 0) AS dropout_risk FROM schools"""

GOLD_BUILD = " UNION ALL ".join(
    f"SELECT unnest({tables}) AS table_name, (SELECT count(*) FROM ({query})) AS row_count"
    for query, tables in (
        (
            YEAR_TRENDS,
            ["yearly_enrollment", "average_score_by_year", "learning_growth_by_year"],
        ),
        (GENDER_ENROLLMENT, ["gender_enrollment"]),
        (GRADE_ENROLLMENT, ["grade_enrollment"]),
        (DISTRICT_SCORECARD, ["district_enrollment", "pass_rate_by_district"]),
        (DISTRICT_SCORECARD, ["attendance_vs_performance", "skill_index_by_district"]),
        (DISTRICT_RESOURCES, ["urban_rural_comparison", "resource_efficiency"]),
        (DISTRICT_PERFORMANCE_GAP, ["district_performance_gap"]),
        (DISTRICT_GROWTH_MOMENTUM, ["district_growth_momentum"]),
        (SCHOOL_PERFORMANCE, ["school_performance", "enrollment_vs_performance"]),
        (HIGH_PERFORMING_SCHOOLS, ["high_performing_schools"]),
        (_SCHOOL_YEARS, ["dropout_risk", "school_ranking"]),
        (
            SCHOOL_STABILITY,
            ["school_stability", "remedial_impact", "early_warning_indicators"],
        ),
        (SCHOOL_TRAJECTORY, ["school_improvement_vs_decline", "learning_trajectory"]),
        ("FROM range(8)", ["enrollment_feature_importance"]),
        ("FROM range(9)", ["dropout_features"]),
    )
)

_FILES_CTE = """
WITH split AS (
    SELECT source_file, line_text,
        line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM enrollment_lines WHERE source_file LIKE '%.csv'
), headers AS (
    SELECT source_file, fields AS header FROM split WHERE is_header
), data_lines AS (
    SELECT * FROM split WHERE NOT is_header AND line_text <> ''
)"""
_TEXT_FIELD = "nullif(fields[list_position(header, '{0}')], '')"
_INTEGER_FIELD = (
    rf"try_cast(regexp_extract({_TEXT_FIELD}, '^[+-]?\d+$') AS INT) AS {{0}}"
)
_DOUBLE_FIELD = rf"try_cast(regexp_extract({_TEXT_FIELD}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS {{0}}"

INGEST_FILES = f"""{_FILES_CTE}
SELECT {_TEXT_FIELD.format("school_id")} AS school_id, {_TEXT_FIELD.format("school_name")} AS school_name,
    {_INTEGER_FIELD.format("academic_year")}, {_TEXT_FIELD.format("district")} AS district,
    {_INTEGER_FIELD.format("grade")}, {_TEXT_FIELD.format("gender")} AS gender,
    {_DOUBLE_FIELD.format("enrolled_students")}, {_DOUBLE_FIELD.format("avg_exam_score")}, source_file
FROM data_lines JOIN headers USING (source_file)"""

FILE_STRUCTURE_CHECK = f"""{_FILES_CTE}, described AS (
    SELECT source_file, len(header)::INT AS column_count,
        (SELECT count(*) FROM data_lines d WHERE d.source_file = h.source_file) AS data_rows,
        coalesce(array_to_string(
            [name FOR name IN ['school_id', 'academic_year', 'district', 'grade', 'gender']
             IF NOT list_contains(header, name)], ','), '') AS missing_columns
    FROM headers h
)
SELECT *, missing_columns = '' AND data_rows > 0 AS passed FROM described"""

INGESTED_FILES = f"SELECT source_file, data_rows FROM ({FILE_STRUCTURE_CHECK})"

_RECORDS_WITH_UPLOAD = (
    f"(FROM school_enrollment UNION ALL BY NAME FROM ({INGEST_FILES}))"
)

WEEKLY_RUN = f"""{_RECORDS_CTE.replace("school_enrollment", _RECORDS_WITH_UPLOAD)}
SELECT academic_year, count(*) AS record_count, {_TOTAL_ENROLLMENT}, {_AVG_EXAM_SCORE} {_FROM_CLEANED_GROUPED}"""
