"""Feed sources: raw feed tables, their cleaning rules, CSV and JDBC transfer."""
