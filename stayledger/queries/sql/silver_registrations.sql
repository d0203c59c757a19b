SELECT DISTINCT ON (registration_number)
    _id, upper(trim(operator_registration_number, ' ')) AS registration_number,
    * EXCLUDE (_id, operator_registration_number)
FROM str_reg_raw
ORDER BY _id DESC NULLS FIRST, address, unit, postal_code, property_type, ward_number, ward_name
