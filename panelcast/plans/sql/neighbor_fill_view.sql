-- Neighbour-filled auxiliary grid.
-- needs: nn_fill
SELECT county, week_start, aux_price, filled FROM nn_fill
