SELECT line FROM report_archive WHERE regexp_matches(line, '\S')
