"""Reports on the portfolio, claims handling, reserves and premium payments."""
