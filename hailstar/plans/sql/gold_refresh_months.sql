-- The fact computed afresh, with the reissued months in place of the original ones.
-- uses: current_yellow AS yellow_trips, fact_trips
SELECT * FROM fact_trips
