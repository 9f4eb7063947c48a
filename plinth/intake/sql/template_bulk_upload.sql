WITH typed AS (
    SELECT seq, ${trimmed(template_name)} AS template_name, ${trimmed(milestone_name)} AS milestone_name,
           TRY_CAST(coalesce(${leading_number(instalment_no)}, '0') AS DECIMAL(38, 20)) AS number,
           TRY_CAST(number AS INTEGER) AS instalment_no,
           TRY_CAST(${read_money(percentage)} AS DECIMAL(5, 2)) AS percentage
    FROM submissions
    WHERE sheet_name = 'Schedule_Templates_Import'
),
checked AS (
    SELECT *, CASE
        WHEN instalment_no IS NULL OR number <> floor(number) OR percentage IS NULL
             OR length(template_name) > 100 OR length(milestone_name) > 150 THEN 'bad_value'
        WHEN template_name IS NULL OR milestone_name IS NULL THEN 'missing_name'
        WHEN EXISTS (SELECT 1 FROM schedule_templates s
                     WHERE s.template_name = t.template_name AND s.instalment_no = t.instalment_no)
            THEN 'duplicate_step'
    END AS own_error
    FROM typed t
),
outcomes AS MATERIALIZED (
    SELECT *, coalesce(own_error,
                       CASE WHEN seq > min(seq) FILTER (own_error IS NULL)
                                       OVER (PARTITION BY template_name, instalment_no)
                            THEN 'duplicate_step' END) AS error
    FROM checked
)
SELECT o.seq, o.error, a.template_name, a.instalment_no, a.milestone_name, a.percentage
FROM outcomes o
LEFT JOIN outcomes a ON a.seq = o.seq AND a.error IS NULL
