-- The names of the schedule table's rules that a row breaks, with nulls for those it keeps.
[CASE WHEN instalment_no IS NULL THEN 'instalment_no:null' END,
 CASE WHEN due_amount IS NULL THEN 'due_amount:null' END,
 CASE WHEN instalment_no NOT BETWEEN 1 AND 15 THEN 'instalment_no:range' END,
 CASE WHEN length(milestone_name) > 100 THEN 'milestone_name:length' END,
 CASE WHEN length(status) > 20 THEN 'status:length' END,
 CASE WHEN status NOT IN ('Pending', 'Partially Paid', 'Paid', 'Overdue', 'Cancelled') THEN 'status:domain' END]
