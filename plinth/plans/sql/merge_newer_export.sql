WITH ledger AS MATERIALIZED (${edited_ledger}),
sides AS (
    SELECT booking_id, coalesce(n.unit_id, b.unit_id) AS unit_id, coalesce(n.client_id, b.client_id) AS client_id,
           coalesce(n.booking_price, b.booking_price) AS booking_price, l.cancelled_instalments,
           if(l.unit_id IS NULL, NULL, {status: l.booking_status}) AS our_sale,
           if(b.unit_id IS NULL, NULL, {status: b.booking_status}) AS old_sale,
           if(n.unit_id IS NULL, NULL, {status: n.booking_status}) AS new_sale,
           if(a.agreement_id IS NULL, NULL, {status: a.agreement_status}) AS old_deed,
           if(l.has_agreement, {status: l.agreement_status}, old_deed) AS our_deed,
           if(n.agreement_id IS NULL, NULL, {status: n.agreement_status}) AS new_deed
    FROM ledger l
    FULL JOIN newer_bookings n USING (booking_id)
    LEFT JOIN bookings b USING (booking_id)
    LEFT JOIN agreements a USING (booking_id)
),
judged AS MATERIALIZED (
    SELECT *, ${merge_outcome(our_sale, old_sale, new_sale)} AS booking_outcome,
           ${merge_outcome(our_deed, old_deed, new_deed)} AS agreement_outcome,
           booking_outcome = 'applied' AND new_sale.status = 'Cancelled' AS withdraws,
           CASE WHEN agreement_outcome = 'applied' THEN new_deed.status END AS deed_edit,
           CASE WHEN deed_edit = 'Done' THEN 'Payment Collection'
                WHEN deed_edit = 'Cancelled' OR withdraws THEN 'Available' END AS unit_write
    FROM sides
)
SELECT j.booking_id, booking_outcome, agreement_outcome, j.unit_id, client_id, booking_price,
       CASE WHEN deed_edit = 'Done' THEN 'Payment Collection' WHEN deed_edit = 'Cancelled' THEN 'Cancelled'
            WHEN booking_outcome IN ('added', 'applied') THEN new_sale.status
            ELSE our_sale.status END AS booking_status,
       CASE WHEN agreement_outcome = 'applied' THEN new_deed.status
            WHEN withdraws AND agreement_outcome IS NOT NULL THEN 'Cancelled'
            WHEN agreement_outcome = 'added' THEN new_deed.status
            ELSE our_deed.status END AS agreement_status,
       (SELECT coalesce((SELECT arg_max(unit_write, booking_id) FROM judged WHERE unit_id = j.unit_id),
                        (SELECT any_value(unit_status) FROM ledger WHERE unit_id = j.unit_id), status)
        FROM units WHERE unit_id = j.unit_id) AS unit_status,
       CAST(CASE WHEN withdraws OR deed_edit = 'Cancelled' THEN s.instalments
                 ELSE coalesce(cancelled_instalments, s.cancelled) END AS INTEGER) AS cancelled_instalments
FROM judged j,
     LATERAL (SELECT count(*) AS instalments, count(*) FILTER (status = 'Cancelled') AS cancelled
              FROM payment_schedules WHERE booking_id = j.booking_id) s
