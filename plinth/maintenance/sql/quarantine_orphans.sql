WITH sound_projects AS (FROM projects),
sound_buyers AS (FROM buyers),
sound_schedule_templates AS (FROM schedule_templates),
bad_blocks AS (${failed_link(blocks, block_id, project_id, projects, p.project_id = c.project_id)}),
sound_blocks AS (FROM blocks WHERE block_id NOT IN (SELECT row_key FROM bad_blocks)),
bad_units AS MATERIALIZED (
    ${failed_link(units, unit_id, project_id, projects, p.project_id = c.project_id)}
    UNION ALL ${failed_link(units, unit_id, project_id,block_code, blocks, p.project_id = c.project_id AND p.block_code = c.block_code)}
),
sound_units AS (FROM units WHERE unit_id NOT IN (SELECT row_key FROM bad_units)),
bad_bookings AS MATERIALIZED (
    ${failed_link(bookings, booking_id, project_id, projects, p.project_id = c.project_id)}
    UNION ALL ${failed_link(bookings, booking_id, unit_id, units, p.unit_id = c.unit_id)}
    UNION ALL ${failed_link(bookings, booking_id, client_id, buyers, p.client_id = c.client_id)}
    UNION ALL ${failed_link(bookings, booking_id, schedule_template, schedule_templates, p.template_name = c.schedule_template)}
        AND c.schedule_template <> ''
),
sound_bookings AS (FROM bookings WHERE booking_id NOT IN (SELECT row_key FROM bad_bookings)),
bad_instalments AS MATERIALIZED (
    ${failed_link(payment_schedules, schedule_id, booking_id, bookings, p.booking_id = c.booking_id)}
),
sound_payment_schedules AS (FROM payment_schedules WHERE schedule_id NOT IN (SELECT row_key FROM bad_instalments))
FROM bad_blocks UNION ALL FROM bad_units UNION ALL FROM bad_bookings UNION ALL FROM bad_instalments
UNION ALL ${failed_link(agreements, agreement_id, booking_id, bookings, p.booking_id = c.booking_id)}
UNION ALL ${failed_link(agreements, agreement_id, client_id, buyers, p.client_id = c.client_id)}
UNION ALL ${failed_link(payments, payment_id, project_id, projects, p.project_id = c.project_id)}
UNION ALL ${failed_link(payments, payment_id, booking_id, bookings, p.booking_id = c.booking_id)}
UNION ALL ${failed_link(payments, payment_id, schedule_id,booking_id, payment_schedules, p.schedule_id = c.schedule_id AND p.booking_id = c.booking_id)}
    AND c.schedule_id IS NOT NULL
