-- uses: split_records
SELECT
    texts[list_position(header, '_id')] AS _id,
    texts[list_position(header, 'operator_registration_number')] AS operator_registration_number,
    texts[list_position(header, 'address')] AS address,
    texts[list_position(header, 'unit')] AS unit,
    texts[list_position(header, 'postal_code')] AS postal_code,
    texts[list_position(header, 'property_type')] AS property_type,
    texts[list_position(header, 'ward_number')] AS ward_number,
    texts[list_position(header, 'ward_name')] AS ward_name
FROM split_records
WHERE is_latest AND file_name = 'short-term-rental-registrations-data.csv'
    AND len(texts) = len(header)
