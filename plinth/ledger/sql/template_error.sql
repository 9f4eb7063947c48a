-- Why a booking cannot use the named template; null if it can, or if the name is blank.
(SELECT CASE
    WHEN coalesce($1, '') = '' THEN NULL
    WHEN count(*) = 0 THEN 'Schedule template ' || $1 || ' does not exist'
    WHEN sum(step.percentage) <> 100 THEN 'Total percentage for template ' || $1 || ' is not 100'
    WHEN min(step.instalment_no) < 1 OR max(step.instalment_no) > 15 OR max(length(step.milestone_name)) > 100
        THEN 'Invalid step in template ' || $1
 END
 FROM schedule_templates step
 WHERE step.template_name = $1)
