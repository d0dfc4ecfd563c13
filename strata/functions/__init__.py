"""Column expressions shared by the jobs: names, months, money, durations, casts."""
