"""The warehouse's jobs as lazy DataFrame plans: silver cleaning, the gold
star, exploratory measures, trends, reports, quality checks and the
bronze-to-gold pipeline."""
