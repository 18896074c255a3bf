-- As byte_bpe.sql, for long pieces: each step contracts every occurrence of the pair with the lowest rank.
-- In a run of equal tokens (aaaa) pairs overlap, and every second one counted from the run's start is taken.
with recursive parts(piece, position, id, open) as (
    select piece, position, tokens.id, true
    from (
        select piece, unnest(bytes) as byte, generate_subscripts(bytes, 1)::int as position
        from (select piece, string_split(text, '') as bytes from pieces)
    )
    join tokens on tokens.text = byte
  union all (
    with pairs as materialized (
        select runs.*, merges.id as merged
        from (
            select *, max(case when id is distinct from id_before then position end) over in_order as run_start
            from (
                select piece, position, id, lead(id) over in_order as after, lead(position) over in_order as next,
                    lag(position) over in_order as before, lag(id) over in_order as id_before
                from parts where open
                window in_order as (partition by piece order by position)
            )
            window in_order as (partition by piece order by position)
        ) runs
        left join merges on left_id = runs.id and right_id = after
    ), best as (
        select piece, min(merged) as best from pairs group by piece
    ), taken as materialized (
        select piece, position from pairs join best using (piece)
        where merged = best and (id <> after or (position - run_start) // (next - position) % 2 = 0)
    )
    select p.piece, p.position, case when t.piece is not null then best else id end, best is not null
    from pairs p
    join best on best.piece = p.piece
    left join taken t on t.piece = p.piece and t.position = p.position
    left join taken gone on gone.piece = p.piece and gone.position = p.before
    where gone.piece is null
  )
)
select piece, id from parts where not open order by piece, position
