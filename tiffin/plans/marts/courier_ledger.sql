-- uses: courier_pay
SELECT * EXCLUDE (scale, share) FROM courier_pay WHERE scale = 'monthly'
