-- The names of the payment table's rules that a row breaks, with nulls for those it keeps.
[CASE WHEN receipt_no IS NULL THEN 'receipt_no:null' END,
 CASE WHEN payment_date IS NULL THEN 'payment_date:null' END,
 CASE WHEN amount IS NULL THEN 'amount:null' END,
 CASE WHEN basic_amount IS NULL THEN 'basic_amount:null' END,
 CASE WHEN gst_amount IS NULL THEN 'gst_amount:null' END,
 CASE WHEN length(receipt_no) > 50 THEN 'receipt_no:length' END,
 CASE WHEN length(payment_mode) > 50 THEN 'payment_mode:length' END,
 CASE WHEN length(payment_type) > 30 THEN 'payment_type:length' END,
 CASE WHEN length(bank_name) > 100 THEN 'bank_name:length' END,
 CASE WHEN payment_type NOT IN ('Self Transfer', 'Loan') THEN 'payment_type:domain' END]
