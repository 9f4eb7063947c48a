${control_total(unit_financials, total_received)}
UNION ALL ${control_total(current_due_schedule, due_amount)}
UNION ALL ${control_total(unit_dashboard, due_amount)}
UNION ALL ${control_total(unit_financial_summary, total_received)}
UNION ALL ${control_total(dashboard_master, balance_amount_raw)}
UNION ALL ${control_total(agreement_dashboard, total_paid)}
UNION ALL ${control_total(agreement_summary, total_count)}
UNION ALL ${control_total(unit_live_status, booking_price)}
UNION ALL ${control_total(revenue_summary, total_revenue)}
UNION ALL ${control_total(outstanding_balances, balance)}
UNION ALL ${control_total(inventory_status, unit_count)}
