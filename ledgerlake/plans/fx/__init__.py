"""Exchange rate cleaning and currency conversion."""
