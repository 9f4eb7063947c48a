WITH records AS (
    SELECT *, (SELECT count(*) FROM bookings WHERE client_id = r.client_id) AS sales,
           (SELECT count(*) FROM agreements WHERE client_id = r.client_id) AS deeds
    FROM buyers r JOIN (${buyer_identity_clusters}) USING (client_id)
),
merged AS (
    SELECT cluster_id, arg_min(client_code, client_id) AS client_code, arg_min(client_name, client_id) AS client_name,
           ${first_detail(phone)} AS phone, ${first_detail(email)} AS email,
           ${first_detail(address)} AS address, ${first_detail(dob)} AS dob,
           count(*) AS record_count, CAST(sum(sales) AS BIGINT) AS booking_count,
           CAST(sum(deeds) AS BIGINT) AS agreement_count,
           CAST(sum(if(client_id = cluster_id, 0, sales)) AS BIGINT) AS moved_bookings
    FROM records
    GROUP BY cluster_id
)
SELECT cluster_id AS client_id, * EXCLUDE (cluster_id) FROM merged
