WITH staged AS $int_trips_unioned, facts AS $fct_trips
FROM $control_totals
