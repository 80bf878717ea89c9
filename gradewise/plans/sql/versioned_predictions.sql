-- From which quarter's end to which each delivery was its assay's latest arrived one; the prediction is the model's.
WITH quarters AS (
    SELECT DISTINCT strftime(arrived_at::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y') || '-Q' || quarter(arrived_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS name
    FROM incoming_assays
),
arrivals AS (
    SELECT DISTINCT assay_id, delivery_no,
           strftime(arrived_at::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y') || '-Q' || quarter(arrived_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS arrived_in
    FROM incoming_assays
),
held AS (
    SELECT q.name, a.assay_id, max(a.delivery_no) AS delivery_no
    FROM quarters q JOIN arrivals a ON a.arrived_in <= q.name
    GROUP BY q.name, a.assay_id
)
SELECT assay_id, delivery_no, min(name) AS first_version, max(name) AS last_version
FROM held GROUP BY assay_id, delivery_no
