-- The code lists of the trip files' data dictionary; Helix supplies yellow cabs only.
SELECT * FROM (VALUES
    ('vendor', 1, 'Creative Mobile Technologies'),
    ('vendor', 2, 'Curb Mobility'),
    ('vendor', 6, 'Myle Technologies Inc'),
    ('vendor', 7, 'Helix'),
    ('rate_code', 1, 'Standard rate'),
    ('rate_code', 2, 'JFK'),
    ('rate_code', 3, 'Newark'),
    ('rate_code', 4, 'Nassau or Westchester'),
    ('rate_code', 5, 'Negotiated fare'),
    ('rate_code', 6, 'Group ride'),
    ('rate_code', 99, 'Null/unknown'),
    ('payment_type', 0, 'Flex Fare trip'),
    ('payment_type', 1, 'Credit card'),
    ('payment_type', 2, 'Cash'),
    ('payment_type', 3, 'No Charge'),
    ('payment_type', 4, 'Dispute'),
    ('payment_type', 5, 'Unknown'),
    ('payment_type', 6, 'Voided Trip'),
    ('trip_type', 1, 'Street-hail'),
    ('trip_type', 2, 'Dispatch')
) AS names (code_kind, code, label)
