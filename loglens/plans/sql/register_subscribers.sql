-- Submissions accepted by the strict rule.
SELECT signup_id, address FROM subscribers WHERE regexp_matches(address, '^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+\z')
