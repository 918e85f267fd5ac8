-- Each row of the customers change table once, with its positions as envelopes spell them.
SELECT DISTINCT *,
    regexp_replace(lower(hex(start_lsn)), '(.{8})(.{8})', '\1:\2:') AS commit_lsn,
    regexp_replace(lower(hex(seqval)), '(.{8})(.{8})', '\1:\2:') AS change_lsn
FROM customers_ct
