"""Column expressions shared by reports and jobs: money, periods and business labels."""
