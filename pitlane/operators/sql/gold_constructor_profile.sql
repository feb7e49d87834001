SELECT constructor_id AS constructorId, constructor_ref AS constructorRef, name, nationality,
       wikipedia_url AS wikipediaUrl, first_season_year AS firstSeasonYear, last_season_year AS lastSeasonYear,
       seasons_raced AS seasonsRaced, total_race_entries AS totalRaceEntries, total_wins AS totalWins,
       total_podiums AS totalPodiums, total_poles AS totalPoles, total_fastest_laps AS totalFastestLaps,
       total_career_points AS totalCareerPoints, constructor_championships AS constructorChampionships,
       total_drivers_fielded AS totalDriversFielded
FROM v_constructor_profile
