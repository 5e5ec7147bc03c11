-- The distinct normalized addresses and phones of every known visitor.
SELECT fullvisitorid, 'email' AS contact_type, lower(trim(email, ' ')) AS contact
FROM crm_contacts
WHERE fullvisitorid <> '' AND contains(email, '@')
UNION
SELECT fullvisitorid, 'phone', '+' || regexp_replace(phone, '[^0-9]', '', 'g') AS contact
FROM crm_contacts
WHERE fullvisitorid <> '' AND length(contact) > 7
