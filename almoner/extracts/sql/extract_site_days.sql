SELECT * FROM ${site_days_all_time} WHERE activity_date >= DATE '2024-07-01'
