-- uses: checked_records
-- The loadable registrations of every delivery.
SELECT
    v['_id']::DECIMAL(38, 0)::BIGINT AS _id,
    v['operator_registration_number'] AS operator_registration_number,
    v['address'] AS address,
    v['unit'] AS unit,
    v['postal_code'] AS postal_code,
    v['property_type'] AS property_type,
    v['ward_number']::DECIMAL(38, 0)::BIGINT AS ward_number,
    v['ward_name'] AS ward_name,
    snapshot_date
FROM checked_records
WHERE file_name = 'short-term-rental-registrations-data.csv' AND bad_column IS NULL AND NOT ragged
