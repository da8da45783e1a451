-- needs: training_frame, period_split
SELECT t.*, p.split FROM training_frame t JOIN period_split p ON t.symbol = p.symbol AND t.date = p.date
