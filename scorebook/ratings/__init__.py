"""Team strength ratings on a common scale across competitions."""
