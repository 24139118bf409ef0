SELECT city, isp, province FROM carriers_checked WHERE reason IS NULL
