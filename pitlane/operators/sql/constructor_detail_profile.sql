SELECT constructor_id, constructor_ref, name, nationality, wikipedia_url, first_season_year, last_season_year, seasons_raced, total_race_entries, total_wins, total_podiums, total_poles, total_fastest_laps, total_career_points, total_drivers_fielded FROM v_constructor_profile WHERE constructor_id = 1
