-- The stream adds exactly the rows that a batch run would.
-- uses: pending_plays
SELECT * FROM pending_plays
