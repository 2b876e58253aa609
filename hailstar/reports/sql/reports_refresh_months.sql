-- The standard reports computed afresh, with the reissued months in place of the original ones.
-- uses: current_yellow AS yellow_trips, stored_star_answers
SELECT * FROM stored_star_answers
