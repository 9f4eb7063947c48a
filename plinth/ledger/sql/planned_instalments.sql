-- The instalments of a table of bookings whose templates are known to be usable.
SELECT booking_id, instalment_no, milestone_name,
       CAST(share + CASE WHEN instalment_no = max(instalment_no) OVER plan
                         THEN booking_price - sum(share) OVER plan ELSE 0 END AS DECIMAL(12, 2)) AS due_amount
FROM (
    SELECT b.booking_id, b.booking_price, t.instalment_no, t.milestone_name,
           round(CAST(b.booking_price AS DECIMAL(22, 2)) * t.percentage * 0.01, 2) AS share
    FROM $1 b
    JOIN schedule_templates t ON t.template_name = nullif(b.schedule_template, '')
)
WINDOW plan AS (PARTITION BY booking_id)
