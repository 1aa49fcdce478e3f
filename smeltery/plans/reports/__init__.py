"""Sales reports. Amounts are summed in exact cents and per currency, as no currency conversion is applied."""
