-- One piece of text per row of pieces (piece, text); text holds a character for each byte.
-- Each step contracts, in every open piece, the leftmost pair of neighbours with the lowest rank.
-- A spot is a piece's number and a position in it, packed into one integer that sorts by both.
with recursive parts(spot, id, open) as (
    select (piece::bigint << 32) | position, tokens.id, true
    from (
        select piece, unnest(bytes) as byte, generate_subscripts(bytes, 1) as position
        from (select piece, string_split(text, '') as bytes from pieces)
    )
    join tokens on tokens.text = byte
  union all (
    with pairs as materialized (
        select neighbours.*, spot >> 32 as piece, (merges.id::bigint << 32) | (spot & 4294967295) as candidate
        from (
            select spot, id, lead(id) over in_order as after, lead(spot) over in_order as next, lag(spot) over in_order as before
            from parts where open
            window in_order as (order by spot)
        ) neighbours
        left join merges on left_id = neighbours.id and right_id = after and next >> 32 = spot >> 32
    ), best as (
        select piece, min(candidate) as best from pairs group by piece
    )
    select spot, case when candidate = best then (best >> 32)::int else id end, best is not null
    from pairs join best using (piece)
    where best is null or before is distinct from (piece << 32) | (best & 4294967295)
  )
)
select (spot >> 32)::int as piece, id from parts where not open order by spot
