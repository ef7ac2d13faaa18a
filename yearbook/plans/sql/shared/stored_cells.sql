-- uses: stored_figures
UNPIVOT stored_figures ON COLUMNS(* EXCLUDE (country_code, year, bloc)) INTO NAME indicator_name VALUE value
