SELECT id, start_date_et, start_date_et::DATE AS date_et FROM wide_facts
