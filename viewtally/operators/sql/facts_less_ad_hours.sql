-- The facts of the relation `viewing`, set up so that their cells' hours leave ads out.
(SELECT * REPLACE (num_seconds_played_no_ads AS num_seconds_played_with_ads)
 FROM ${classified_viewing})
